-- uses: case_states, master_cases
SELECT s.* EXCLUDE (revision_id, revised_at, state_no, is_last),
    CASE WHEN m.sku IS NULL THEN 'INSERT' WHEN revision_id IS NULL THEN 'MISSING'
        WHEN (s.code_norm, s.vendor, s.pkg, s.gw, s.cbm, s.sqm, s.final_location)
            IS DISTINCT FROM (m.code_norm, m.vendor, m.pkg, m.gw, m.cbm, m.sqm, m.final_location) THEN 'UPDATE'
        ELSE 'UNCHANGED' END AS change_type
FROM case_states s LEFT JOIN master_cases m ON m.sku = s.sku
WHERE is_last

-- uses: case_states
WITH compared AS (
    SELECT s.revision_id, s.sku, s.state_no, s.revised_at, if(b.sku IS NULL, 'INSERT', 'UPDATE') AS change_type,
        list_where(['code_norm', 'vendor', 'pkg', 'gw', 'cbm', 'sqm', 'final_location'], list_transform([
            s.code_norm IS DISTINCT FROM b.code_norm, s.vendor IS DISTINCT FROM b.vendor, s.pkg IS DISTINCT FROM b.pkg,
            s.gw IS DISTINCT FROM b.gw, s.cbm IS DISTINCT FROM b.cbm, s.sqm IS DISTINCT FROM b.sqm,
            s.final_location IS DISTINCT FROM b.final_location
        ], lambda differs: differs OR b.sku IS NULL)) AS changed_fields
    FROM case_states s LEFT JOIN case_states b ON b.sku = s.sku AND b.state_no = s.state_no - 1
    WHERE s.revision_id IS NOT NULL
)
SELECT revision_id, sku, row_number() OVER (PARTITION BY sku ORDER BY state_no) AS change_no, change_type,
    changed_fields, revised_at, state_no = max(state_no) OVER (PARTITION BY sku) AS is_current
FROM compared WHERE len(changed_fields) > 0

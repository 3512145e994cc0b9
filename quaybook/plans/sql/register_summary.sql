-- uses: case_flow_codes
WITH counts AS (
    SELECT 'total' AS section, 'all' AS item, count(*) AS row_count FROM case_register
    UNION ALL SELECT 'vendor', vendor, count(*) FROM case_register GROUP BY vendor
    UNION ALL SELECT 'flow_code', flow_code::VARCHAR, count(*) FROM case_flow_codes GROUP BY flow_code
    UNION ALL SELECT 'area_source', area_source, count(*) FROM case_flow_codes GROUP BY area_source
)
SELECT *, 100 * row_count / nullif((SELECT count(*) FROM case_register), 0) AS share_pct FROM counts

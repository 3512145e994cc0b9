-- uses: register_rows, skus, case_flow_codes, master_cases
WITH own AS (
    SELECT sku, row_id, source_file,
        nullif(regexp_replace(regexp_replace(upper(shipment_code), '[\s\v\x85\pZ]', '', 'g'), '-+', '-', 'g'), '')
            AS code_norm,
        vendor, pkg, gw, cbm, sqm, final_location, flow_code
    FROM register_rows JOIN skus USING (case_no) JOIN case_flow_codes USING (row_id)
)
SELECT o.row_id, sku, m.row_id AS kept_row_id, o.source_file,
    [name FOR name IN [
        CASE WHEN o.code_norm IS DISTINCT FROM m.code_norm THEN 'code_norm' END,
        CASE WHEN o.vendor IS DISTINCT FROM m.vendor THEN 'vendor' END,
        CASE WHEN o.pkg IS DISTINCT FROM m.pkg THEN 'pkg' END,
        CASE WHEN o.gw IS DISTINCT FROM m.gw THEN 'gw' END,
        CASE WHEN o.cbm IS DISTINCT FROM m.cbm THEN 'cbm' END,
        CASE WHEN o.sqm IS DISTINCT FROM m.sqm THEN 'sqm' END,
        CASE WHEN o.final_location IS DISTINCT FROM m.final_location THEN 'final_location' END,
        CASE WHEN o.flow_code IS DISTINCT FROM m.flow_code THEN 'flow_code' END
    ] IF name IS NOT NULL] AS differing_fields,
    len(differing_fields) > 0 AS conflict
FROM own o JOIN master_cases m USING (sku) WHERE o.row_id <> m.row_id

-- uses: register_rows, skus, case_flow_codes
SELECT sku, row_id, source_file, count(*) OVER (PARTITION BY sku) AS copies,
    nullif(regexp_replace(regexp_replace(upper(shipment_code), '[\s\v\x85\pZ]', '', 'g'), '-+', '-', 'g'), '')
        AS code_norm,
    vendor, pkg, gw, cbm, sqm, final_location, flow_code
FROM register_rows JOIN skus USING (case_no) JOIN case_flow_codes USING (row_id)
QUALIFY row_id = min(row_id) OVER (PARTITION BY sku)

-- uses: stocked_cases, case_flow_codes, billed_codes, invoice_validation
WITH verdicts AS (
    SELECT code_norm, match_status, err_gw, err_cbm FROM invoice_validation JOIN billed_codes USING (invoice_code)
    QUALIFY row_number() OVER (PARTITION BY code_norm ORDER BY first_line_id) = 1
)
SELECT sku, row_id, source_file, code_norm, vendor, pkg, gw, cbm, sqm, s.final_location, s.flow_code, flow_desc,
    first_seen, last_seen, stock_qty, match_status, err_gw, err_cbm
FROM stocked_cases s JOIN case_flow_codes USING (row_id) LEFT JOIN verdicts USING (code_norm)

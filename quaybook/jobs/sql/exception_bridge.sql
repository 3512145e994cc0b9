-- uses: invoice_validation, billed_codes, master_cases
SELECT invoice_code, sku, code_norm, if(sku IS NULL, 'Unmapped', 'Mapped') AS mapping_status, method, err_gw, err_cbm
FROM invoice_validation JOIN billed_codes USING (invoice_code) LEFT JOIN master_cases USING (code_norm)
WHERE match_status = 'FAIL'

-- uses: exception_bridge, master_cases
SELECT sku, m.code_norm, vendor, final_location, count(*) AS exception_count,
    string_agg(invoice_code, ', ' ORDER BY invoice_code) AS invoice_codes,
    max(abs(coalesce(err_gw, 0))) AS worst_err_gw, max(abs(coalesce(err_cbm, 0))) AS worst_err_cbm,
    CASE WHEN worst_err_gw > 100 THEN 'HIGH' WHEN worst_err_gw > 10 THEN 'MEDIUM' ELSE 'LOW' END AS gw_severity,
    CASE WHEN worst_err_cbm > 1 THEN 'HIGH' WHEN worst_err_cbm > 0.1 THEN 'MEDIUM' ELSE 'LOW' END AS cbm_severity
FROM exception_bridge JOIN master_cases m USING (sku)
GROUP BY sku, m.code_norm, vendor, final_location

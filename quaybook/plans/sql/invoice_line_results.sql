-- uses: invoice_pools, invoice_validation
SELECT line_id, row_number() OVER (ORDER BY rev_no NULLS LAST, line_id) AS sort_no, rev_no, shipment_code, pkgs,
    if(isfinite(weight_kg), weight_kg, NULL) AS weight_kg, if(isfinite(cbm), cbm, NULL) AS cbm,
    coalesce(pool_pkgs, 0) AS pool_pkgs, coalesce(v.pkg_status, 'NO_MATCH') AS pkg_status,
    coalesce(match_status, 'NO_MATCH') AS match_status, coalesce(method, 'NO_MATCH') AS method,
    coalesce(picked_count, 0) AS picked_count, err_gw, err_cbm
FROM invoice_lines
LEFT JOIN invoice_validation v ON v.invoice_code = shipment_code
LEFT JOIN invoice_pools p ON p.invoice_code = shipment_code

-- The tolerances for each invoice code, by its vendor and warehouse.
-- uses: billed_codes
SELECT invoice_code, b.vendor_code, b.warehouse, coalesce(gw_tol, 0.10) AS gw_tol, coalesce(cbm_tol, 0.10) AS cbm_tol
FROM billed_codes b LEFT JOIN tolerance_profiles p
    ON (p.vendor_code = b.vendor_code AND p.warehouse IN (b.warehouse, '*'))
        OR (p.vendor_code = '*' AND p.warehouse = '*')
QUALIFY row_number() OVER (PARTITION BY invoice_code ORDER BY p.vendor_code = '*', p.warehouse = '*', profile_id) = 1

-- uses: master_cases
WITH coded AS (
    SELECT sku, final_location, coalesce(
        (SELECT min(vendor_code) FROM vendor_codes v WHERE v.vendor = m.vendor), upper(left(vendor, 3))) AS vendor_code
    FROM master_cases m
)
SELECT sku, c.vendor_code, final_location, profile_id,
    coalesce(gw_tol, 0.10) AS gw_tol, coalesce(cbm_tol, 0.10) AS cbm_tol
FROM coded c LEFT JOIN tolerance_profiles p
    ON [p.vendor_code, p.warehouse] IN ([c.vendor_code, final_location], [c.vendor_code, '*'], ['*', '*'])
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY p.vendor_code = '*', p.warehouse = '*', profile_id) = 1

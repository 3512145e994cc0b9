-- uses: billed_codes, pool_members, numbered_units
WITH lines AS (
    SELECT invoice_code, count(*) AS lines, sum(pkg) AS pkgs
    FROM pool_members JOIN packing_lines USING (packing_id) GROUP BY invoice_code
)
SELECT invoice_code, vendor_code, vendor_type, billed_pkgs, billed_gw, billed_cbm, coalesce(lines, 0) AS pool_lines,
    coalesce(pkgs, 0)::BIGINT AS pool_pkgs,
    (SELECT count(*) FROM numbered_units u WHERE u.invoice_code = b.invoice_code) AS pool_units,
    if(coalesce(pkgs, 0) >= billed_pkgs, 'PASS', 'FAIL') AS pkg_status
FROM billed_codes b LEFT JOIN lines USING (invoice_code)

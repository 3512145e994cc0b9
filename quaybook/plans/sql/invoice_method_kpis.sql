-- uses: invoice_validation
SELECT coalesce(v.method, 'ALL') AS method, count(*) AS codes, count(*) FILTER (match_status = 'PASS') AS passed,
    count(*) FILTER (match_status = 'FAIL') AS failed, 100 * passed / codes AS pass_pct,
    avg(abs(coalesce(err_gw, 0))) AS avg_err_gw, avg(abs(coalesce(err_cbm, 0))) AS avg_err_cbm
FROM invoice_validation v GROUP BY ROLLUP (v.method) HAVING count(*) > 0

-- uses: invoice_pools, search_outcomes
SELECT p.invoice_code, billed_pkgs, billed_gw, billed_cbm,
    CASE search_kind WHEN 'exact' THEN 'exact-exploded' WHEN 'swap' THEN 'robust-greedy-local-exploded'
        ELSE 'no-candidate' END AS method,
    coalesce(len(picked), 0) AS picked_count, picked_gw, picked_cbm, err_gw, err_cbm, pkg_status,
    if(abs(err_gw) <= 0.10, 'PASS', 'FAIL') AS gw_status, if(abs(err_cbm) <= 0.10, 'PASS', 'FAIL') AS cbm_status,
    if('FAIL' IN (pkg_status, gw_status, cbm_status), 'FAIL', 'PASS') AS match_status
FROM invoice_pools p LEFT JOIN search_outcomes s ON s.invoice_code = p.invoice_code AND attempt = 'UNIT'

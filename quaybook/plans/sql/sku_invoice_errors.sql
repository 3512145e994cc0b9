-- uses: master_build
SELECT sku, match_status, err_gw, err_cbm, gw, cbm,
    round(abs(coalesce(err_gw, 0)) + abs(coalesce(err_cbm, 0)), 6) AS total_error
FROM master_build

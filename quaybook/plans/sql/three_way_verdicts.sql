-- uses: master_build
WITH filled AS (
    SELECT * REPLACE (coalesce(err_gw, 0) AS err_gw, coalesce(err_cbm, 0) AS err_cbm) FROM master_build
)
SELECT sku, row_number() OVER (ORDER BY abs(err_gw) DESC, abs(err_cbm) DESC, sku) AS sort_no, match_status, stock_qty,
    gw, cbm, final_location, flow_code, err_gw, err_cbm, if(match_status = 'FAIL', 'FAIL', 'PASS') AS verdict,
    CASE WHEN round(abs(err_gw), 6) > round(gw * 10 / 100, 6) THEN 'GW_TOLERANCE_EXCEEDED'
        WHEN round(abs(err_cbm), 6) > round(cbm * 10 / 100, 6) THEN 'CBM_TOLERANCE_EXCEEDED'
        ELSE 'WITHIN_TOLERANCE' END AS tolerance_status
FROM filled

-- uses: master_build
WITH failures AS (
    SELECT sku, match_status, err_gw, err_cbm, gw, cbm,
        round(abs(coalesce(err_gw, 0)) + abs(coalesce(err_cbm, 0)), 6) AS total_error
    FROM master_build WHERE match_status IS DISTINCT FROM 'PASS'
)
SELECT (row_number() OVER (ORDER BY total_error DESC, sku))::INTEGER AS rank_no, * FROM failures QUALIFY rank_no <= 20

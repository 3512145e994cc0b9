-- uses: exception_bridge, exceptions_by_sku
SELECT count(*) AS exceptions, avg(abs(coalesce(err_gw, 0))) AS mean_abs_err_gw,
    avg(abs(coalesce(err_cbm, 0))) AS mean_abs_err_cbm, count(DISTINCT sku) AS affected_skus,
    (SELECT max(exception_count) FROM exceptions_by_sku) AS max_per_sku,
    (SELECT avg(exception_count) FROM exceptions_by_sku) AS mean_per_sku
FROM exception_bridge

-- uses: invoice_validation, exception_bridge
WITH errors AS (
    SELECT invoice_code, unnest(['gw', 'cbm']) AS measure, abs(unnest([err_gw, err_cbm])) AS gap,
        abs(unnest([billed_gw, billed_cbm])) AS billed
    FROM invoice_validation WHERE match_status = 'FAIL'
), mapped AS (
    SELECT invoice_code, count(*) AS skus, count(*) FILTER (abs(err_gw) > 10) AS heavy
    FROM exception_bridge WHERE mapping_status = 'Mapped' GROUP BY invoice_code
), shares AS (
    SELECT *, round(100 * gap / nullif(billed, 0), 6) AS pct FROM errors LEFT JOIN mapped USING (invoice_code)
)
SELECT measure,
    CASE WHEN pct IS NULL THEN 'UNRATED' WHEN pct <= 5 THEN 'LOW' WHEN pct <= 10 THEN 'MEDIUM'
        WHEN pct <= 20 THEN 'HIGH' WHEN pct <= 50 THEN 'VERY_HIGH' ELSE 'OVER_LIMIT' END AS band,
    count(*) AS codes, round(sum(coalesce(gap, 0)), 6) AS error_sum,
    sum(coalesce(skus, 0))::BIGINT AS sku_exceptions, sum(coalesce(heavy, 0))::BIGINT AS high_gw_exceptions
FROM shares GROUP BY measure, band

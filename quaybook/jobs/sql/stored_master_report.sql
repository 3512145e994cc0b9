-- uses: master_build, master_upsert
WITH versions AS (
    SELECT 'published' AS version, sku, gw, cbm, sqm, final_location, first_seen, stock_qty, match_status
    FROM master_build
    UNION ALL
    SELECT 'revised', sku, u.gw, u.cbm, u.sqm, u.final_location, first_seen, stock_qty, match_status
    FROM master_upsert u LEFT JOIN master_build USING (sku)
), placed AS (
    SELECT *, date_trunc('month', coalesce(first_seen, DATE '2024-01-01')) AS month,
        final_location || month AS cell, gw IS NOT NULL AND cbm IS NOT NULL AS complete
    FROM versions
)
SELECT version, count(sku) AS cases, count(*) FILTER (match_status = 'FAIL') AS failed_cases,
    coalesce(sum(stock_qty), 0)::BIGINT AS total_stock, coalesce(sum(sqm), 0) AS total_sqm,
    count(DISTINCT final_location) AS locations, count(DISTINCT month) AS months, count(DISTINCT cell) AS cells,
    count(DISTINCT cell) FILTER (first_seen IS NOT NULL) AS seen_cells, count(*) FILTER (complete) AS complete_cases,
    sum(gw) FILTER (complete) / 1000 AS tons, sum(cbm) FILTER (complete) AS total_cbm,
    avg(gw) FILTER (complete) AS avg_gw, avg(cbm) FILTER (complete) AS avg_cbm,
    min(gw) FILTER (complete) AS min_gw, max(gw) FILTER (complete) AS max_gw
FROM (VALUES ('published'), ('revised')) names (version) LEFT JOIN placed USING (version)
GROUP BY version

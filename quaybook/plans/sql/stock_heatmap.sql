-- uses: stocked_cases
WITH cells AS (
    SELECT final_location AS loc, coalesce(date_trunc('month', first_seen), DATE '2024-01-01')::DATE AS month_start,
        count(*) AS sku_count, sum(coalesce(stock_qty, 0))::BIGINT AS stock, sum(coalesce(sqm, 0)) AS sqm
    FROM stocked_cases GROUP BY ALL
)
SELECT *, count(*) OVER place AS active_months, (sum(stock) OVER place)::BIGINT AS total_stock,
    sum(sqm) OVER place AS total_sqm, avg(stock) OVER place AS avg_stock, avg(sqm) OVER place AS avg_sqm,
    if(max(stock) OVER () > 0, greatest(0, stock / max(stock) OVER ()), 0) AS intensity
FROM cells WINDOW place AS (PARTITION BY loc)

-- uses: stock_entries, skus
WITH entries AS (
    SELECT sku, direction, seen_on, loc, min(stock_row_id) AS stock_row_id
    FROM stock_entries JOIN skus USING (case_no) GROUP BY ALL
), aged AS (
    SELECT lower(last(loc ORDER BY seen_on, stock_row_id)) AS loc, (max(seen_on) - min(seen_on))::INTEGER AS days
    FROM entries
    WHERE direction = 'IN' AND seen_on IS NOT NULL AND sku NOT IN (SELECT sku FROM entries WHERE direction = 'OUT')
    GROUP BY sku HAVING max(seen_on) = (SELECT max(seen_on) FROM entries WHERE direction = 'IN')
)
SELECT loc,
    CASE WHEN days < 30 THEN 0 WHEN days < 90 THEN 30 WHEN days < 180 THEN 90 WHEN days < 365 THEN 180 ELSE 365 END
        AS from_days,
    count(*) AS cases, 100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY loc) AS share_pct,
    max(days) AS longest_days
FROM aged GROUP BY loc, from_days

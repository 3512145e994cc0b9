-- uses: stock_entries, skus, master_cases
WITH counted AS (
    SELECT sku, list_sort(list(DISTINCT lower(loc))) AS locs
    FROM stock_entries JOIN skus USING (case_no)
    WHERE direction = 'IN' AND seen_on = (SELECT max(seen_on) FROM stock_entries WHERE direction = 'IN')
    GROUP BY sku
), registered AS (
    SELECT sku, final_location AS register_loc,
        final_location IN (SELECT loc FROM dim_location WHERE kind = 'warehouse') AS expected
    FROM master_cases
)
SELECT sku, register_loc, coalesce(locs, []) AS counted_locs,
    CASE WHEN locs IS NULL THEN 'NOT_COUNTED' WHEN register_loc IS NULL THEN 'NOT_REGISTERED'
        WHEN NOT expected THEN 'NOT_EXPECTED' WHEN list_contains(locs, register_loc) THEN 'MATCH'
        ELSE 'WRONG_WAREHOUSE' END AS finding
FROM registered FULL JOIN counted USING (sku)
WHERE expected OR locs IS NOT NULL

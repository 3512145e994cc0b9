-- uses: read_stock_rows, skus, tracked_events
WITH counted AS (
    SELECT * FROM read_stock_rows JOIN skus USING (case_no)
    WHERE starts_with(sheet_name, 'On hand ') AND seen_on IS NOT NULL AND sku <> 'NAN'
), last_of_day AS (
    SELECT sku, ts::DATE AS day, event_id, status_location AS tracked_loc FROM tracked_events WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, ts::DATE ORDER BY ts DESC, event_id DESC) = 1
)
SELECT stock_row_id, c.sku, seen_on, event_id, tracked_loc,
    CASE WHEN event_id IS NULL THEN 'NO_EVENT'
        WHEN lower(regexp_replace(tracked_loc, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) = lower(loc) THEN 'MATCH'
        ELSE 'MISMATCH' END AS finding
FROM counted c ASOF LEFT JOIN last_of_day e ON c.sku = e.sku AND c.seen_on >= e.day

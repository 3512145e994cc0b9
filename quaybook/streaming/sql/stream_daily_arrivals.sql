-- uses: tracked_events
SELECT coalesce(status_location, 'Unknown') AS loc, ts::DATE AS day,
    count(DISTINCT (sku, ts, stage)) FILTER (received_at <= ts + INTERVAL 168 HOURS) AS arrivals,
    count(*) FILTER (received_at > ts + INTERVAL 168 HOURS) AS late_rows
FROM tracked_events WHERE ts IS NOT NULL GROUP BY ALL

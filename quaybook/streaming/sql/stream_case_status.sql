-- uses: tracked_events
SELECT sku, last(status_location ORDER BY ts, event_id) AS status_location, last(stage ORDER BY ts, event_id) AS stage,
    min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS event_count, coalesce(bool_or(stage = 4), false) AS delivered
FROM tracked_events WHERE ts IS NOT NULL GROUP BY sku

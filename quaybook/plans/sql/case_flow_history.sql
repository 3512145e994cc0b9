-- uses: tracked_events, stocked_cases
WITH history AS (
    SELECT sku, ts, event_id, status_location, stage, 'event' AS source_type FROM tracked_events
    UNION ALL
    SELECT DISTINCT sku, unnest([first_seen, last_seen])::TIMESTAMP, NULL, final_location, NULL, 'simulated'
    FROM stocked_cases WHERE first_seen IS NOT NULL AND sku NOT IN (SELECT sku FROM tracked_events)
)
SELECT sku, row_number() OVER (PARTITION BY sku ORDER BY ts NULLS LAST, event_id) AS seq_no, ts, status_location,
    stage, source_type
FROM history

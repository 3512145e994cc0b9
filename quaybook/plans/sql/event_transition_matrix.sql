-- uses: tracked_events
WITH sent_once AS (
    SELECT sku, ts, stage, min(event_id) AS event_id FROM tracked_events
    WHERE ts IS NOT NULL AND stage IS NOT NULL GROUP BY sku, ts, stage, status_location
), steps AS (
    SELECT sku, lag(stage) OVER (PARTITION BY sku ORDER BY ts, event_id) AS from_stage, stage AS to_stage FROM sent_once
)
SELECT from_stage, to_stage, count(*) AS transitions, count(DISTINCT sku) AS skus,
    [from_stage, to_stage] IN ([0, 1], [1, 2], [2, 3], [3, 4], [1, 4], [2, 4]) AS legal
FROM steps WHERE from_stage IS NOT NULL GROUP BY from_stage, to_stage

-- uses: tracked_events
WITH received AS (
    SELECT *, ts = max(ts) OVER (PARTITION BY sku ORDER BY received_at, event_id) AS becomes_current
    FROM tracked_events WHERE ts IS NOT NULL AND stage IS NOT NULL
), compared AS (
    SELECT *, last_value(if(becomes_current, ts, NULL) IGNORE NULLS) OVER earlier AS current_ts,
        last_value(if(becomes_current, stage, NULL) IGNORE NULLS) OVER earlier AS from_stage
    FROM received
    WINDOW earlier AS (PARTITION BY sku ORDER BY received_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT event_id, sku,
    CASE WHEN ts < current_ts - INTERVAL 24 HOURS THEN 'TIME_REVERSAL'
        WHEN becomes_current AND stage <> from_stage
            AND [from_stage, stage] NOT IN ([0, 1], [1, 2], [2, 3], [3, 4], [1, 4], [2, 4]) THEN 'ILLEGAL_TRANSITION'
    END AS alert,
    from_stage, stage AS to_stage, ts
FROM compared WHERE alert IS NOT NULL

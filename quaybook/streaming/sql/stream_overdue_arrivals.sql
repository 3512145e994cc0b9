-- uses: tracked_events
WITH announced AS (
    SELECT sku, min(ts) AS announced_at FROM tracked_events WHERE stage = 0 AND ts IS NOT NULL GROUP BY sku
), paired AS (
    SELECT *, (
        SELECT min(ts) FROM tracked_events e WHERE e.sku = a.sku AND stage BETWEEN 1 AND 4 AND ts >= announced_at
    ) AS arrived_at
    FROM announced a
)
SELECT *, CASE WHEN arrived_at <= announced_at + INTERVAL 720 HOURS THEN 'ON_TIME'
    WHEN arrived_at IS NOT NULL THEN 'LATE'
    WHEN announced_at + INTERVAL 720 HOURS < TIMESTAMP '2025-08-01 00:00:00' THEN 'OVERDUE' ELSE 'WAITING' END AS status
FROM paired

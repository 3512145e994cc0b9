-- uses: stock_entries, skus, arrivals, tracked_events, master_cases
WITH last_sightings AS (
    SELECT sku, seen_on AS last_seen, lower(loc) AS last_location, max(seen_on) OVER () AS latest
    FROM stock_entries JOIN skus USING (case_no) WHERE direction = 'IN' AND seen_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY seen_on DESC, stock_row_id DESC) = 1
), evidence AS (
    SELECT sku, 1 AS rank, 'DISPATCHED' AS finding, seen_on AS day
    FROM stock_entries JOIN skus USING (case_no) WHERE direction = 'OUT'
    UNION ALL SELECT sku, 2, 'DELIVERED', arrived_at::DATE FROM arrivals JOIN skus USING (case_no) WHERE kind = 'site'
    UNION ALL SELECT sku, 3, 'TRACKED_TO_SITE', ts::DATE FROM tracked_events WHERE stage = 4
)
SELECT l.sku, last_seen, last_location, (latest - last_seen)::INTEGER AS days_absent,
    coalesce(finding, 'UNACCOUNTED') AS finding, day AS evidence_on,
    l.sku IN (SELECT sku FROM master_cases) AS registered
FROM last_sightings l LEFT JOIN evidence e ON e.sku = l.sku AND day >= last_seen
WHERE last_seen < latest
QUALIFY row_number() OVER (PARTITION BY l.sku ORDER BY rank, day) = 1

-- uses: tracked_events
SELECT count(*) AS total_events, count(DISTINCT sku) AS unique_skus,
    count(DISTINCT sku) FILTER (stage = 4) AS completed_flows,
    coalesce(total_events / nullif(unique_skus, 0), 0) AS avg_events_per_sku
FROM tracked_events

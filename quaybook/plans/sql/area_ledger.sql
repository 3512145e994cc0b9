-- uses: arrivals, warehouse_transfers, case_flow_codes
WITH entries AS (
    SELECT row_id, loc, arrived_at AS booked_at, true AS takes FROM arrivals WHERE kind = 'warehouse'
    UNION ALL
    SELECT row_id, from_loc, moved_at, false FROM warehouse_transfers
    UNION ALL
    SELECT w.row_id, w.loc, min(s.arrived_at), false
    FROM arrivals w JOIN arrivals s ON s.row_id = w.row_id AND s.arrived_at > w.arrived_at
    WHERE w.kind = 'warehouse' AND s.kind = 'site'
        AND NOT EXISTS (SELECT 1 FROM warehouse_transfers t WHERE t.row_id = w.row_id AND t.from_loc = w.loc)
    GROUP BY w.row_id, w.loc
), monthly AS (
    SELECT strftime(booked_at, '%Y-%m') AS year_month, loc,
        sum(area_sqm) FILTER (takes) AS taken, sum(area_sqm) FILTER (NOT takes) AS released
    FROM entries JOIN case_flow_codes USING (row_id)
    GROUP BY ALL
), cells AS (
    SELECT loc, capacity_sqm, unnest((SELECT list(DISTINCT year_month) FROM monthly)) AS year_month
    FROM dim_location WHERE kind = 'warehouse'
)
SELECT year_month, loc AS warehouse, round(coalesce(taken, 0), 4) AS in_sqm,
    round(coalesce(released, 0), 4) AS out_sqm, round(in_sqm - out_sqm, 4) AS net_sqm,
    round(sum(net_sqm) OVER (PARTITION BY loc ORDER BY year_month), 4) AS balance_sqm,
    100 * balance_sqm / nullif(coalesce(capacity_sqm, 1000), 0) AS utilisation_pct
FROM cells LEFT JOIN monthly USING (year_month, loc)

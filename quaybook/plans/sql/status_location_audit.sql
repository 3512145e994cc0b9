-- uses: register_rows, arrivals
WITH latest AS (
    SELECT row_id, first(loc ORDER BY arrived_at DESC, loc_pos) AS last_loc FROM arrivals GROUP BY row_id
), pairs AS (
    SELECT coalesce(status_location, 'Unknown') AS declared_loc, coalesce(last_loc, 'Unknown') AS latest_loc,
        is_pre_arrival, count(*) AS cases
    FROM register_rows LEFT JOIN latest USING (row_id)
    GROUP BY ALL
)
SELECT declared_loc, latest_loc, coalesce(kind, 'other') AS declared_kind, cases,
    declared_loc = latest_loc OR (latest_loc = 'Unknown' AND is_pre_arrival) AS agrees
FROM pairs LEFT JOIN dim_location ON loc = declared_loc

-- uses: arrivals
WITH hops AS (
    SELECT row_id, (row_number() OVER journey)::INTEGER AS hop_no, case_no,
        coalesce(lag(loc) OVER journey, 'Port') AS from_loc, loc AS to_loc,
        coalesce(lag(arrived_at) OVER journey, arrived_at) AS started_at, arrived_at AS ended_at, pkg
    FROM arrivals
    WINDOW journey AS (PARTITION BY row_id ORDER BY arrived_at, loc_pos)
)
SELECT * EXCLUDE (pkg), ((epoch_us(ended_at) - epoch_us(started_at)) // 86400000000)::INTEGER AS dwell_days,
    coalesce(pkg, 1) AS packages
FROM hops

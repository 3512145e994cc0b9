-- uses: arrivals
SELECT row_id, loc, case_no, kind, (row_number() OVER journey)::INTEGER AS visit_no, arrived_at,
    lead(arrived_at) OVER journey AS left_at, packages
FROM arrivals
WINDOW journey AS (PARTITION BY row_id ORDER BY arrived_at, loc_pos)

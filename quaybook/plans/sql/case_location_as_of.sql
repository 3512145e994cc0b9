-- uses: arrivals
WITH latest AS (
    SELECT row_id, loc, kind, arrived_at FROM arrivals
    WHERE arrived_at <= TIMESTAMP '2024-12-31 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY arrived_at DESC, priority, loc_pos) = 1
)
SELECT row_id, case_no, coalesce(loc, 'Unknown') AS loc, kind, arrived_at
FROM case_register LEFT JOIN latest USING (row_id)

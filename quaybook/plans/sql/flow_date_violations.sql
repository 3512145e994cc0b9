-- uses: register_rows, arrivals
WITH steps AS (
    SELECT row_id, arrived_at, lag(arrived_at) OVER (PARTITION BY row_id ORDER BY loc_pos) AS previous_at
    FROM arrivals WHERE loc <> 'courier_store'
), broken AS (
    SELECT row_id, 'ORDER' AS rule FROM steps WHERE arrived_at < previous_at
    UNION SELECT row_id, 'REVERSAL' FROM steps WHERE arrived_at < previous_at - INTERVAL 24 HOURS
    UNION SELECT row_id, 'FUTURE' FROM arrivals WHERE arrived_at::DATE - DATE '2025-07-31' > 7
    UNION SELECT row_id, 'PRE_ARRIVAL_OVERDUE' FROM register_rows
        WHERE is_pre_arrival AND DATE '2025-07-31' - etd::DATE > 30
)
SELECT row_id, rule, case_no, vendor FROM broken JOIN register_rows USING (row_id)

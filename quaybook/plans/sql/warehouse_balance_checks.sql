-- uses: arrivals, warehouse_inbound, warehouse_transfers, warehouse_outbound, report_months
WITH located AS (
    SELECT month_end, loc, packages FROM arrivals JOIN report_months ON arrived_at::DATE <= month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, row_id ORDER BY arrived_at DESC, priority, loc_pos) = 1
), came AS (
    SELECT warehouse AS to_loc, arrived_at AS moved_at, packages FROM warehouse_inbound
    UNION ALL SELECT to_loc, moved_at, packages FROM warehouse_transfers
), cells AS (
    SELECT loc AS warehouse, unnest((SELECT list(month_end) FROM report_months)) AS last_day
    FROM dim_location WHERE kind = 'warehouse'
), figures AS (
    SELECT warehouse, strftime(last_day, '%Y-%m') AS year_month,
        (SELECT coalesce(sum(packages), 0)::BIGINT FROM came
            WHERE to_loc = warehouse AND moved_at::DATE <= last_day) AS cum_in,
        (SELECT coalesce(sum(packages), 0)::BIGINT FROM warehouse_outbound
            WHERE from_loc = warehouse AND moved_at::DATE <= last_day) AS cum_out,
        (SELECT coalesce(sum(packages), 0)::BIGINT FROM located WHERE loc = warehouse AND month_end = last_day)
            AS on_hand
    FROM cells
)
SELECT warehouse, year_month, cum_in, cum_out, cum_in - cum_out AS book_stock, on_hand,
    if(cum_out <= 1.05 * cum_in, 'PASS', 'FAIL') AS flow_check,
    CASE WHEN abs(on_hand - book_stock) <= 0.05 * abs(book_stock) THEN 'PASS'
        WHEN abs(on_hand - book_stock) >= 0.10 * abs(book_stock) THEN 'ALERT' ELSE 'FAIL' END AS balance_check
FROM figures

-- uses: warehouse_inbound, warehouse_outbound, inventory_cross_check
WITH figures AS (
    SELECT (SELECT coalesce(sum(packages), 0)::BIGINT FROM warehouse_inbound) AS total_in,
        (SELECT coalesce(sum(packages), 0)::BIGINT FROM warehouse_outbound) AS total_out,
        coalesce(sum(status_packages), 0)::BIGINT AS declared_stock, count(*) FILTER (discrepancy) AS discrepancies,
        (SELECT 100 * coalesce(sum(pkg), 0) / nullif(count(*), 0) FROM case_register) AS pkg_accuracy_pct
    FROM inventory_cross_check
)
SELECT total_in, total_out, total_in - total_out AS expected_stock, declared_stock, discrepancies, pkg_accuracy_pct,
    if(total_in >= total_out, 'PASS', 'FAIL') AS flow_check,
    if(abs(expected_stock - declared_stock) <= 0.05 * expected_stock, 'PASS', 'FAIL') AS stock_check,
    if(pkg_accuracy_pct >= 99, 'PASS', 'FAIL') AS pkg_check,
    if(flow_check = 'PASS' AND stock_check = 'PASS' AND discrepancies = 0, 'PASS', 'FAIL') AS overall
FROM figures

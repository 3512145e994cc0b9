-- uses: register_rows, skus, case_flow_codes, flow_date_violations, invoice_validation, inventory_cross_check
WITH keyed AS (
    SELECT *, row_id IN (SELECT row_id FROM flow_date_violations WHERE rule = 'ORDER') AS out_of_order,
        row_id IN (SELECT row_id FROM flow_date_violations WHERE rule = 'REVERSAL') AS reversed
    FROM register_rows LEFT JOIN skus USING (case_no)
), ratios AS (
    SELECT 'sku_coverage' AS metric, avg((sku IS NOT NULL)::INTEGER) AS ratio, 0.95::DOUBLE AS threshold FROM keyed
    UNION ALL SELECT 'location_coverage', avg((status_location IS NOT NULL)::INTEGER), 0.95 FROM keyed
    UNION ALL SELECT 'flow_coverage', count(DISTINCT flow_code) / 5, 0.90 FROM case_flow_codes
    UNION ALL SELECT 'duplicate_skus', (count(sku) - count(DISTINCT sku)) / nullif(count(*), 0), 0.01 FROM keyed
    UNION ALL SELECT 'null_gw', avg((gw IS NULL)::INTEGER), 0.05 FROM keyed
    UNION ALL SELECT 'null_cbm', avg((cbm IS NULL)::INTEGER), 0.05 FROM keyed
    UNION ALL SELECT 'flow_errors', avg(out_of_order::INTEGER), 0.02 FROM keyed
    UNION ALL SELECT 'time_reversal', avg(reversed::INTEGER), 0.01 FROM keyed
    UNION ALL SELECT 'invoice_fail', avg((match_status = 'FAIL')::INTEGER), 0.20 FROM invoice_validation
    UNION ALL SELECT 'inventory_discrepancy', avg(discrepancy::INTEGER), 0.05 FROM inventory_cross_check
)
SELECT *, if(if(metric LIKE '%coverage', ratio >= threshold, ratio <= threshold), 'PASS', 'FAIL') AS status FROM ratios

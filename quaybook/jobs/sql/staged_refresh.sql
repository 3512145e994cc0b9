-- uses: stock_onhand_summary, case_flow_codes, area_ledger, invoice_validation, master_build, measure_outliers
SELECT 1 AS stage_no, 'stock' AS stage, true AS required, 'completed' AS status, count(*) AS row_count
FROM stock_onhand_summary
UNION ALL SELECT 2, 'flows', true, 'completed', count(*) FROM case_flow_codes
UNION ALL SELECT 3, 'area', true, 'completed', count(*) FROM area_ledger
UNION ALL SELECT 4, 'invoices', false, 'completed', count(*) FROM invoice_validation
UNION ALL SELECT 5, 'master', true, 'completed', count(*) FROM master_build
UNION ALL SELECT 6, 'analytics', false, 'completed', count(*) FROM measure_outliers

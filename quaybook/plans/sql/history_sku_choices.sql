-- uses: case_flow_history
SELECT DISTINCT sku FROM case_flow_history ORDER BY sku LIMIT 100

-- uses: arrivals, warehouse_transfers
SELECT row_id, loc AS warehouse, case_no, arrived_at, strftime(arrived_at, '%Y-%m') AS year_month, packages
FROM arrivals a
WHERE kind = 'warehouse'
    AND NOT EXISTS (SELECT 1 FROM warehouse_transfers t WHERE t.row_id = a.row_id AND t.to_loc = a.loc)

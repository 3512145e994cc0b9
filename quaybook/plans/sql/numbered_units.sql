-- The packages in the pool of each invoice code, in pool order.
-- uses: pool_members, packing_units
SELECT *, (row_number() OVER (PARTITION BY invoice_code ORDER BY packing_id, unit_no))::INTEGER AS pool_no
FROM pool_members JOIN packing_units USING (packing_id)

-- uses: search_outcomes, numbered_units, packing_code_segments, invoice_code_expansion
SELECT invoice_code, packing_id, unit_no, pool_no, unit_gw, unit_cbm, u.shipment_code AS packing_code, pkg AS line_pkg,
    storage_class,
    EXISTS (SELECT 1 FROM invoice_code_expansion e
        WHERE e.invoice_code = u.invoice_code AND full_code = u.shipment_code)
        AS named_on_invoice
FROM numbered_units u JOIN search_outcomes USING (invoice_code)
JOIN packing_lines USING (packing_id) JOIN packing_code_segments USING (packing_id)
WHERE attempt = 'UNIT' AND list_contains(picked, pool_no)

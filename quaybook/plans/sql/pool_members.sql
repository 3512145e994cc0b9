-- The packing lines in the pool of each invoice code.
-- uses: billed_codes, invoice_code_expansion, packing_code_segments
SELECT invoice_code, packing_id
FROM billed_codes JOIN invoice_code_expansion USING (invoice_code) JOIN packing_lines ON shipment_code = full_code
WHERE vendor_type <> 'NO_DATA'
UNION
SELECT invoice_code, packing_id
FROM billed_codes b JOIN packing_code_segments
    ON seg1 = pieces[1] AND seg2 = pieces[2] AND seg3 = pieces[3] AND seg4 = pieces[4]
WHERE b.vendor_type <> 'NO_DATA'

-- uses: master_cases
SELECT (row_number() OVER (ORDER BY gw DESC NULLS LAST, sku))::INTEGER AS rank_no, sku, vendor, final_location,
    CASE flow_code WHEN 1 THEN 'Direct Delivery' WHEN 2 THEN 'Via Warehouse' WHEN 3 THEN 'Via Base' ELSE 'Other' END
        AS delivery_type,
    pkg, gw, cbm
FROM master_cases QUALIFY rank_no <= 5

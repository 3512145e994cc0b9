WITH invoiced AS (
    SELECT * REPLACE (if(isfinite(weight_kg), weight_kg, NULL) AS weight_kg, if(isfinite(cbm), cbm, NULL) AS cbm)
    FROM invoice_lines
), packed AS (
    SELECT * REPLACE (if(isfinite(gw), gw, NULL) AS gw, if(isfinite(cbm), cbm, NULL) AS cbm) FROM packing_lines
), lines AS (
    SELECT 'invoice_lines' AS source_table, line_id AS source_id, shipment_code, abs(pkgs::BIGINT) AS pkg,
        abs(weight_kg) AS gw, abs(cbm) AS volume,
        min(line_id) OVER (PARTITION BY rev_no, shipment_code, pkgs, weight_kg, cbm, operation_date, warehouse, remark)
            AS first_id
    FROM invoiced
    UNION ALL
    SELECT 'packing_lines', packing_id, shipment_code, pkg, gw, cbm,
        min(packing_id) OVER (PARTITION BY shipment_code, vendor_code, case_no, pkg, gw, cbm, received_at, loc)
    FROM packed
)
SELECT source_table, source_id, shipment_code,
    [reason FOR reason IN [
        if(regexp_matches(shipment_code, '[^\s\v\x85\pZ]'), NULL, 'NO_CODE'),
        if(pkg >= 1, NULL, 'NO_PACKAGES'),
        if(gw >= 0.1, NULL, 'LOW_WEIGHT'),
        if(volume >= 0.001, NULL, 'LOW_VOLUME'),
        if(first_id = source_id, NULL, 'REPEAT')
    ] IF reason IS NOT NULL] AS reasons,
    nullif(first_id, source_id) AS repeat_of
FROM lines WHERE len(reasons) > 0

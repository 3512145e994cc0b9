SELECT packing_id, unnest(generate_series(1, pkg))::INTEGER AS unit_no, shipment_code, gw / pkg AS unit_gw,
    cbm / pkg AS unit_cbm
FROM packing_lines WHERE pkg >= 1 AND isfinite(gw) AND isfinite(cbm)

-- One row per register row and location at which it has a time.
-- uses: register_rows
WITH times AS (
    SELECT * EXCLUDE (case_no, shipment_code, vendor, source_file, category, description, pkg, gw, cbm, sqm,
        area, etd, eta, status_location, wh_handling, site_handling, total_handling)
    FROM case_register
), cells AS (
    SELECT * FROM times UNPIVOT (arrived_at FOR loc IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT row_id, loc, arrived_at, kind, loc_pos, priority, case_no, vendor, pkg, packages, status_location
FROM cells JOIN dim_location USING (loc) JOIN register_rows USING (row_id)

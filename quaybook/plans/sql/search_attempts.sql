-- What each search starts from: by single packages, by whole lines, and by packages under the code's profile.
-- uses: billed_codes, pool_members, numbered_units, code_tolerances
WITH units AS (
    SELECT invoice_code, list(unit_gw ORDER BY pool_no) AS gws, list(unit_cbm ORDER BY pool_no) AS cbms
    FROM numbered_units GROUP BY invoice_code
), lines AS (
    SELECT invoice_code, list(gw ORDER BY packing_id) AS gws, list(cbm ORDER BY packing_id) AS cbms
    FROM pool_members JOIN packing_lines USING (packing_id) WHERE isfinite(gw) AND isfinite(cbm) GROUP BY invoice_code
), attempts AS (
    SELECT *, 'UNIT' AS attempt, 0.10::DOUBLE AS gw_tol, 0.10::DOUBLE AS cbm_tol FROM units
    UNION ALL SELECT *, 'LINE', 0.10, 0.10 FROM lines
    UNION ALL SELECT units.*, 'PROFILE', gw_tol, cbm_tol FROM units JOIN code_tolerances USING (invoice_code)
)
SELECT attempts.*, len(gws) AS n, billed_pkgs AS k, billed_gw, billed_cbm
FROM attempts JOIN billed_codes USING (invoice_code) WHERE billed_pkgs >= 1

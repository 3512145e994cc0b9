-- The register with null for NaN and infinity, and with its default number of packages.
SELECT * REPLACE (
        CASE WHEN isfinite(gw) THEN gw END AS gw,
        CASE WHEN isfinite(cbm) THEN cbm END AS cbm,
        CASE WHEN isfinite(sqm) THEN sqm END AS sqm,
        CASE WHEN isfinite(area) THEN area END AS area),
    coalesce(nullif(pkg, 0), 1) AS packages,
    coalesce(contains(lower(status_location), 'pre arrival'), false) AS is_pre_arrival
FROM case_register

-- uses: register_rows, arrivals
WITH coded AS (
    SELECT *, CASE WHEN sqm > 0 THEN sqm WHEN area > 0 THEN area END AS measured,
        CASE WHEN is_pre_arrival THEN 0 ELSE least(4, 1 + (
            SELECT count(*) FROM arrivals a WHERE a.row_id = r.row_id AND kind = 'warehouse'
        )) END::INTEGER AS flow_code
    FROM register_rows r
)
SELECT row_id, flow_code,
    ['Pre Arrival', 'Port → Site', 'Port → WH → Site', 'Port → WH → Base → Site',
        'Port → WH → WH → Base → Site'][flow_code + 1] AS flow_desc,
    coalesce(status_location, 'Unknown') AS final_location, packages,
    coalesce(measured, 1.5::DOUBLE * packages) AS area_sqm,
    CASE WHEN measured IS NULL THEN 'ESTIMATED' ELSE 'ACTUAL' END AS area_source,
    coalesce(total_handling, pkg, 1) AS handling
FROM coded

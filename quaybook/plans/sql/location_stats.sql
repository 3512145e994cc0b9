-- uses: master_cases
SELECT final_location,
    CASE WHEN kind = 'warehouse' THEN 'WAREHOUSE' WHEN kind = 'site' THEN 'SITE_DELIVERED'
        WHEN final_location = 'Pre Arrival' THEN 'PRE_ARRIVAL' ELSE 'OTHER' END AS location_class,
    count(*) AS cases, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
    (row_number() OVER (ORDER BY count(*) DESC, final_location))::INTEGER AS rank_no,
    sum(pkg)::BIGINT AS packages, sum(gw) / 1000 AS tons, avg(gw) AS avg_gw, sum(cbm) AS total_cbm,
    sum(cbm) / count(*) AS cbm_per_case,
    CASE WHEN kind IS DISTINCT FROM 'warehouse' THEN NULL WHEN round(cbm_per_case, 3) < 1 THEN 'HIGH'
        WHEN round(cbm_per_case, 3) < 2 THEN 'GOOD' ELSE 'POOR' END AS efficiency
FROM master_cases LEFT JOIN dim_location ON loc = final_location
GROUP BY final_location, kind

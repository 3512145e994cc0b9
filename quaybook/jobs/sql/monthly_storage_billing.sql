-- uses: prorated_storage_charges, master_cases
WITH lines AS (
    SELECT year_month, warehouse, count(*) AS cases, sum(coalesce(cbm, 0)) AS total_cbm,
        total_cbm / 2.5 AS total_sqm, rate, total_sqm * rate AS cost
    FROM prorated_storage_charges JOIN master_cases USING (sku)
    GROUP BY year_month, warehouse, rate
)
SELECT *, CASE WHEN round(total_sqm, 6) < 100 THEN 'LOW' WHEN round(total_sqm, 6) < 500 THEN 'MEDIUM'
    WHEN round(total_sqm, 6) < 1000 THEN 'HIGH' ELSE 'VERY_HIGH' END AS usage_band
FROM lines
UNION ALL
SELECT year_month, 'TOTAL', sum(cases)::BIGINT, sum(total_cbm), sum(total_sqm),
    sum(cost) / nullif(sum(total_sqm), 0), sum(cost), 'SUMMARY'
FROM lines GROUP BY year_month

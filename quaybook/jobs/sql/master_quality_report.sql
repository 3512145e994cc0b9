-- uses: skus, master_cases, measure_outliers
SELECT 'totals' AS section,
    unnest(['register_rows', 'unique_skus', 'rows_without_sku', 'duplicate_rows']) AS item,
    unnest([count(*), count(DISTINCT sku), count(*) - count(sku), count(sku) - count(DISTINCT sku)]) AS n
FROM case_register LEFT JOIN skus USING (case_no)
UNION ALL
SELECT 'nulls', unnest(['pkg', 'gw', 'cbm', 'sqm', 'code_norm', 'location']),
    count(*) - unnest([count(pkg), count(gw), count(cbm), count(sqm), count(code_norm),
        count(nullif(final_location, 'Unknown'))])
FROM master_cases
UNION ALL
SELECT 'outliers', unnest(['gw', 'cbm']), unnest([count(*) FILTER (measure = 'gw'), count(*) FILTER (measure = 'cbm')])
FROM measure_outliers
UNION ALL SELECT 'flow_code', flow_code::VARCHAR, count(*) FROM master_cases GROUP BY flow_code
UNION ALL SELECT 'vendor', vendor, count(*) FROM master_cases GROUP BY vendor
UNION ALL (
    SELECT 'location', final_location, count(*) FROM master_cases
    GROUP BY final_location ORDER BY count(*) DESC, final_location LIMIT 10
)

-- uses: master_cases
SELECT row_number() OVER (ORDER BY gw DESC NULLS LAST, sku) AS sort_no, sku, code_norm, vendor, final_location, gw,
    count(*) OVER () AS total_hits
FROM master_cases
WHERE concat_ws('|', sku, code_norm, vendor, final_location, source_file) ILIKE '%depot%'
QUALIFY sort_no BETWEEN 51 AND 100

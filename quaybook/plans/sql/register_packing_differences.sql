-- uses: master_cases, skus
WITH packed AS (
    SELECT sku, count(*) AS lines, sum(pkg)::BIGINT AS packed_pkg,
        round(sum(gw) FILTER (isfinite(gw)), 6) AS packed_gw, round(sum(cbm) FILTER (isfinite(cbm)), 6) AS packed_cbm
    FROM packing_lines JOIN skus USING (case_no) GROUP BY sku
)
SELECT sku, pkg, gw, cbm, coalesce(lines, 0) AS packing_lines, packed_pkg, packed_gw, packed_cbm,
    CASE WHEN lines IS NULL THEN 'NOT_PACKED' WHEN row_id IS NULL THEN 'NOT_REGISTERED'
        WHEN pkg <> packed_pkg THEN 'PACKAGES_DIFFER'
        WHEN round(abs(gw - packed_gw), 6) > 0.10 THEN 'WEIGHT_DIFFERS'
        WHEN round(abs(cbm - packed_cbm), 6) > 0.10 THEN 'VOLUME_DIFFERS'
    END AS finding
FROM master_cases FULL JOIN packed USING (sku)
WHERE finding IS NOT NULL

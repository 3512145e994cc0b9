-- uses: skus, case_flow_codes
WITH checks AS (
    SELECT 'flow_coverage' AS kpi, count(DISTINCT flow_code)::DOUBLE AS measured, 5::DOUBLE AS threshold,
        true AS must_equal
    FROM case_flow_codes
    UNION ALL SELECT 'pkg_accuracy', 100 * count(pkg) / nullif(count(*), 0), 99, false FROM case_register
    UNION ALL SELECT 'sku_integrity', count(sku) - count(DISTINCT sku), 0, true
        FROM case_register JOIN skus USING (case_no)
    UNION ALL SELECT 'location_coverage', 100 * count(status_location) / nullif(count(*), 0), 90, false
        FROM case_register
), judged AS (
    SELECT kpi, measured, threshold,
        if(if(must_equal, measured = threshold, measured >= threshold), 'PASS', 'FAIL') AS status
    FROM checks
)
SELECT *, (count(*) FILTER (status = 'PASS') OVER ())::INTEGER AS passed_checks FROM judged

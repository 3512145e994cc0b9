-- uses: master_build
SELECT count(*) AS total, count(*) FILTER (match_status = 'PASS') AS pass_cases,
    count(*) FILTER (match_status = 'FAIL') AS fail_cases, count(*) FILTER (match_status IS NULL) AS no_data_cases,
    100 * fail_cases / nullif(total, 0) AS mismatch_pct, 100 * count(DISTINCT flow_code) / 5 AS flow_coverage_pct,
    100 * count(stock_qty) / nullif(total, 0) AS stock_coverage_pct,
    100 * count(sqm) / nullif(total, 0) AS sqm_coverage_pct, count(DISTINCT final_location) AS location_count
FROM master_build

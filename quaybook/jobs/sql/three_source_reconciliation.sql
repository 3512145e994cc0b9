-- uses: master_build, stock_onhand_summary, invoice_validation
SELECT (SELECT count(*) FROM case_register) AS register_rows,
    (SELECT count(*) FROM stock_onhand_summary) AS stock_cases,
    (SELECT count(*) FROM invoice_validation) AS invoice_codes,
    count(*) AS total_records, count(DISTINCT flow_code) AS flow_codes, count(DISTINCT final_location) AS locations,
    count(DISTINCT vendor) AS vendor_count, count(*) FILTER (match_status = 'FAIL') AS invoice_fail_count,
    coalesce(avg((match_status = 'PASS')::INTEGER), 0) AS invoice_pass_rate,
    count(stock_qty) / nullif(count(*), 0) AS stock_qty_coverage, count(sqm) / nullif(count(*), 0) AS sqm_coverage
FROM master_build

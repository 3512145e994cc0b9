-- uses: read_stock_rows
SELECT sheet_name, count(*) AS row_count, count(*) - count(case_no) AS rows_without_case,
    count(DISTINCT case_no) AS distinct_cases, count(*) - count(seen_on) AS undated_rows,
    min(seen_on) AS first_date, max(seen_on) AS last_date,
    (SELECT count(DISTINCT sheet_name) >= 2 FROM stock_rows
        WHERE sheet_name IN ('SKU summary', 'Date trend', 'Monthly analysis')) AS workbook_valid
FROM read_stock_rows GROUP BY sheet_name

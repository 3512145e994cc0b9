-- uses: invoice_validation
WITH runs AS (
    SELECT shipment_code AS invoice_code,
        first(operation_date ORDER BY line_id DESC) FILTER (operation_date IS NOT NULL) AS operation_date,
        coalesce(array_to_string(list_sort(list(DISTINCT rev_no) FILTER (rev_no IS NOT NULL)), ', '), 'N/A')
            AS rev_list,
        count(DISTINCT rev_no) AS rev_count
    FROM invoice_lines GROUP BY shipment_code
), failed AS (
    SELECT *, round(abs(coalesce(err_gw, 0)) + abs(coalesce(err_cbm, 0)), 6) AS total_error
    FROM invoice_validation JOIN runs USING (invoice_code) WHERE match_status = 'FAIL'
)
SELECT invoice_code, row_number() OVER (ORDER BY total_error DESC, operation_date NULLS LAST, invoice_code) AS sort_no,
    method, pkg_status, err_gw, err_cbm, total_error, operation_date, rev_list, rev_count
FROM failed

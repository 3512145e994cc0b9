-- The master cases with what the stock counts saw of them.
-- uses: master_cases, stock_entries, skus
WITH spans AS (
    SELECT sku, min(seen_on) AS first_seen, max(seen_on) AS last_seen,
        first(qty ORDER BY seen_on DESC NULLS LAST, stock_row_id DESC) AS stock_qty
    FROM stock_entries JOIN skus USING (case_no) WHERE direction = 'IN' GROUP BY sku
)
SELECT * FROM master_cases LEFT JOIN spans USING (sku)

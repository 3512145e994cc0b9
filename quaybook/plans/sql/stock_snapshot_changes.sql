-- uses: skus
WITH snapshots AS (
    SELECT sheet_name, row_number() OVER (ORDER BY sheet_name) AS n
    FROM (SELECT DISTINCT sheet_name FROM stock_rows WHERE starts_with(sheet_name, 'On hand '))
), listed AS (
    SELECT DISTINCT n, sku FROM stock_rows JOIN snapshots USING (sheet_name) JOIN skus USING (case_no)
    WHERE sku <> 'NAN'
), compared AS (
    SELECT n, (n - 1, sku) IN (SELECT (n, sku) FROM listed) AS in_previous,
        (n + 1, sku) IN (SELECT (n, sku) FROM listed) AS in_next, n > min(n) OVER (PARTITION BY sku) AS seen_before
    FROM listed
)
SELECT sheet_name,
    (SELECT count(*) FROM compared c WHERE c.n = s.n) AS cases,
    (SELECT count(*) FROM compared c WHERE c.n = s.n AND NOT in_previous) AS appeared,
    (SELECT count(*) FROM compared c WHERE c.n = s.n AND NOT in_previous AND seen_before) AS returned,
    (SELECT count(*) FROM compared c WHERE c.n = s.n - 1 AND NOT in_next) AS vanished
FROM snapshots s

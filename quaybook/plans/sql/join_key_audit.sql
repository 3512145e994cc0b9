-- uses: skus
WITH right_side AS (
    SELECT right_table, case_no, sku FROM (
        SELECT 'stock_rows' AS right_table, case_no FROM stock_rows
        UNION ALL SELECT 'case_events', case_no FROM case_events
        UNION ALL SELECT 'packing_lines', case_no FROM packing_lines
    ) LEFT JOIN skus USING (case_no)
), left_side AS (
    SELECT case_no, sku FROM case_register LEFT JOIN skus USING (case_no)
), figures AS (
    SELECT name AS right_table,
        (SELECT count(*) FROM left_side) AS left_rows,
        (SELECT count(*) FROM right_side r WHERE r.right_table = name) AS right_rows,
        (SELECT count(sku) - count(DISTINCT sku) FROM left_side) AS left_duplicates,
        (SELECT count(sku) - count(DISTINCT sku) FROM right_side r WHERE r.right_table = name) AS right_duplicates,
        (SELECT count(*) FROM left_side
            WHERE sku IN (SELECT sku FROM right_side r WHERE r.right_table = name)) AS matched_rows,
        (SELECT count(sku) FROM left_side
            WHERE case_no IN (SELECT case_no FROM right_side r WHERE r.right_table = name)) AS matched_as_written,
        (SELECT count(*) FROM left_side JOIN right_side r USING (sku) WHERE r.right_table = name) AS pairs
    FROM (VALUES ('stock_rows'), ('case_events'), ('packing_lines')) AS tables(name)
)
SELECT * EXCLUDE (pairs), pairs + left_rows - matched_rows AS joined_rows FROM figures

-- Every case number of any table, as written and as trimmed, with its SKU. Those without one are left out.
WITH written AS (
    SELECT case_no FROM case_register
    UNION SELECT case_no FROM case_revisions
    UNION SELECT case_no FROM case_events
    UNION SELECT case_no FROM packing_lines
    UNION SELECT case_no FROM stock_rows
    UNION SELECT regexp_replace(case_no, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FROM stock_rows
), compact AS (
    SELECT case_no, translate(regexp_replace(upper(case_no), '[\s\v\x85\pZ]', '', 'g'), '–—', '--') AS text
    FROM written
)
SELECT case_no, regexp_replace(text, '^0+([A-Z0-9])', '\1') AS sku FROM compact WHERE text <> ''

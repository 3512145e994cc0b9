-- The stock rows with trimmed texts, null for a missing case number, and their day.
WITH trimmed AS (
    SELECT stock_row_id, sheet_name, qty, status,
        regexp_replace(COLUMNS(['case_no', 'loc', 'date_text']), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    FROM stock_rows
)
SELECT * REPLACE (CASE WHEN lower(case_no) NOT IN ('', 'nan') THEN case_no END AS case_no),
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') AND date_text NOT LIKE '0000%'
            THEN try_strptime(date_text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
        WHEN regexp_full_match(date_text, '\d\d?-[A-Za-z]{3}') THEN try_strptime(date_text || '-2024', '%d-%b-%Y')
    END::DATE AS seen_on
FROM trimmed

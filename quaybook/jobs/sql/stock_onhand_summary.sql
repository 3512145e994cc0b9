-- uses: stock_entries
WITH per_case AS (
    SELECT case_no, count(*) FILTER (direction = 'IN') AS in_count,
        min(seen_on) FILTER (direction = 'IN') AS first_in, max(seen_on) FILTER (direction = 'IN') AS last_seen,
        coalesce(string_agg(seen_on::VARCHAR, ', ' ORDER BY seen_on) FILTER (direction = 'IN'), '') AS all_in_dates,
        first(loc ORDER BY seen_on DESC NULLS LAST, stock_row_id DESC) FILTER (direction = 'IN') AS last_location,
        bool_or(direction = 'OUT') AS has_left,
        coalesce(string_agg(seen_on::VARCHAR, ', ' ORDER BY seen_on) FILTER (direction = 'OUT'), '') AS out_dates,
        (SELECT max(seen_on) FROM stock_entries WHERE direction = 'IN') AS latest
    FROM stock_entries GROUP BY case_no
)
SELECT * EXCLUDE (has_left, out_dates, latest),
    CASE WHEN has_left THEN 'OUT (by OUTsheet)' WHEN last_seen < latest THEN 'OUT (absent in latest snapshot)'
        ELSE 'IN' END AS status,
    CASE WHEN has_left THEN 'OutDates: ' || out_dates
        WHEN last_seen < latest THEN 'LastSeen: ' || last_seen || ' ; GlobalLatest: ' || latest ELSE '' END AS note
FROM per_case

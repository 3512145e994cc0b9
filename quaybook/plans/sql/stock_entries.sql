-- uses: read_stock_rows
WITH sightings AS (
    SELECT stock_row_id, case_no,
        if(if(sheet_name = 'SKU summary', contains(status, 'OUT'), regexp_matches(lower(sheet_name), 'out|dispatch')),
            'OUT', 'IN') AS direction,
        seen_on, coalesce(loc, '') AS loc, sheet_name, qty
    FROM read_stock_rows
    WHERE case_no IS NOT NULL AND sheet_name NOT IN ('Onhand_Summary', 'Date trend', 'Monthly analysis')
)
SELECT * FROM sightings
QUALIFY row_number() OVER (PARTITION BY case_no, direction, seen_on, loc ORDER BY stock_row_id) = 1

-- uses: stock_onhand_summary
WITH items AS (
    SELECT unnest(['total', 'first_in', 'last_seen', 'location', 'status']) AS section,
        unnest(['all', strftime(first_in, '%Y-%m'), strftime(last_seen, '%Y-%m'), last_location, status]) AS item,
        first_in, last_seen
    FROM stock_onhand_summary
)
SELECT section, item, count(*) AS cases, min(first_in) AS earliest, max(last_seen) AS latest
FROM items WHERE item IS NOT NULL GROUP BY ALL

-- uses: billed_codes, search_outcomes
WITH best AS (
    SELECT invoice_code, attempt AS match_level, search_kind, round(abs(err_gw) + abs(err_cbm), 6) AS total_error
    FROM search_outcomes WHERE found AND attempt IN ('LINE', 'UNIT')
    QUALIFY row_number() OVER (
        PARTITION BY invoice_code ORDER BY search_kind, if(search_kind = 'swap', total_error, 0), attempt) = 1
)
SELECT invoice_code, match_level IS NOT NULL AS found, match_level, search_kind, total_error
FROM billed_codes LEFT JOIN best USING (invoice_code)

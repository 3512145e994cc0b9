-- For each attempt with up to 18 items, the lexicographically first set that fits, out of all sets.
-- uses: search_attempts
WITH masks AS (
    SELECT invoice_code, attempt, k, n, unnest(range(1 << n)) AS mask FROM search_attempts WHERE n <= 18
), sets AS (
    SELECT invoice_code, attempt, list_filter(generate_series(1, n), lambda item: (mask >> (item - 1)) & 1 = 1) AS items
    FROM masks WHERE bit_count(mask) = k
)
SELECT invoice_code, attempt, min(items) AS items
FROM sets JOIN search_attempts USING (invoice_code, attempt)
WHERE round(abs(list_sum(list_select(gws, items)) - billed_gw), 6) <= gw_tol
    AND round(abs(list_sum(list_select(cbms, items)) - billed_cbm), 6) <= cbm_tol
GROUP BY ALL

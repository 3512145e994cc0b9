-- uses: search_outcomes
SELECT invoice_code, found, picked, picked_gw, picked_cbm FROM search_outcomes
WHERE attempt = 'UNIT' AND search_kind = 'swap'

-- The pick of each attempt, its sums and errors, and whether it fits.
-- uses: search_attempts, exact_picks, swap_picks
SELECT invoice_code, attempt, if(n <= 18, 'exact', 'swap') AS search_kind, coalesce(items, [])::INTEGER[] AS picked,
    round(list_sum(list_select(gws, items)), 6) AS picked_gw,
    round(list_sum(list_select(cbms, items)), 6) AS picked_cbm,
    round(picked_gw - billed_gw, 6) AS err_gw, round(picked_cbm - billed_cbm, 6) AS err_cbm,
    coalesce(abs(err_gw) <= gw_tol AND abs(err_cbm) <= cbm_tol, false) AS found
FROM search_attempts
LEFT JOIN (SELECT * FROM exact_picks UNION ALL SELECT * FROM swap_picks) USING (invoice_code, attempt)

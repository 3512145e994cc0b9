-- For each attempt with more than 18 items, the pick after swapping. One recursion step visits one slot.
-- uses: search_attempts
WITH RECURSIVE scored AS (
    SELECT *, list_transform(generate_series(1, n), lambda item: {
        score: round(0.6 * abs(gws[item] / greatest(cbms[item], 1e-6) - billed_gw / greatest(billed_cbm, 1e-6))
            + 0.4 * (abs(gws[item] - mean_gw) / greatest(billed_gw, 1e-6)
                + abs(cbms[item] - mean_cbm) / greatest(billed_cbm, 1e-6)), 7),
        item: item
    }) AS scores
    FROM (SELECT *, list_avg(gws) AS mean_gw, list_avg(cbms) AS mean_cbm FROM search_attempts WHERE n > 18 AND k <= n)
), steps AS (
    SELECT invoice_code, attempt, list_transform(list_sort(scores)[:k], lambda entry: entry.item) AS slots,
        0::BIGINT AS step, 0::BIGINT AS last_swap
    FROM scored
    UNION ALL
    SELECT invoice_code, attempt, if(improves, slots[:slot - 1] || [best_item] || slots[slot + 1:], slots), step + 1,
        if(improves, step + 1, last_swap)
    FROM (
        SELECT *, coalesce(least_error < abs(gap_gw) + abs(gap_cbm) - 1e-7, false) AS improves,
            list_position(list_transform(errors, lambda error: error <= least_error + 1e-7), true) AS best_item
        FROM (
            SELECT *, list_min(errors) AS least_error FROM (
                SELECT *, list_transform(list_zip(gws, cbms), lambda spare, item: if(list_contains(slots, item), NULL,
                    abs(gap_gw + held_gw - spare[1]) + abs(gap_cbm + held_cbm - spare[2]))) AS errors
                FROM (
                    SELECT *, step % k + 1 AS slot, gws[slots[step % k + 1]] AS held_gw,
                        cbms[slots[step % k + 1]] AS held_cbm,
                        billed_gw - list_sum(list_select(gws, slots)) AS gap_gw,
                        billed_cbm - list_sum(list_select(cbms, slots)) AS gap_cbm
                    FROM steps JOIN search_attempts USING (invoice_code, attempt)
                    WHERE k < n AND step < 300 * k AND step - last_swap < k
                )
                WHERE round(abs(gap_gw), 6) > gw_tol OR round(abs(gap_cbm), 6) > cbm_tol
            )
        )
    )
)
SELECT invoice_code, attempt, list_sort(arg_max(slots, step)) AS items FROM steps GROUP BY ALL

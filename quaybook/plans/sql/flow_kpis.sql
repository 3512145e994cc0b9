-- uses: flow_traceability, case_flow_codes
SELECT
    coalesce(100 * count(DISTINCT case_no) FILTER (to_loc = 'marine_base') / nullif(count(DISTINCT case_no), 0), 0)
        AS base_pass_pct,
    (SELECT coalesce(100 * avg((flow_code = 1)::INTEGER), 0) FROM case_flow_codes) AS direct_pct,
    coalesce(avg(dwell_days)
        FILTER (from_loc IN ('Port', 'hazmat_store', 'depot_indoor', 'depot_central', 'depot_yard')), 0)
        AS avg_dwell_days
FROM flow_traceability

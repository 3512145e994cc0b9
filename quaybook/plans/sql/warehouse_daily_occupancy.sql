-- uses: case_visits, case_flow_codes, report_days
WITH present AS (
    SELECT loc, day, count(*) AS cases, sum(v.packages) AS packages, sum(area_sqm) AS area_sqm
    FROM case_visits v JOIN case_flow_codes USING (row_id)
    JOIN report_days ON day >= arrived_at::DATE AND day < coalesce(left_at::DATE, DATE '9999-12-31')
    GROUP BY ALL
), cells AS (
    SELECT loc, capacity_sqm, unnest((SELECT list(day) FROM report_days)) AS day
    FROM dim_location WHERE kind = 'warehouse'
)
SELECT loc AS warehouse, day, coalesce(cases, 0) AS cases, coalesce(packages, 0)::BIGINT AS packages,
    round(coalesce(area_sqm, 0), 4) AS used_sqm, used_sqm > 0.85 * coalesce(capacity_sqm, 1000) AS over_limit
FROM cells LEFT JOIN present USING (loc, day)

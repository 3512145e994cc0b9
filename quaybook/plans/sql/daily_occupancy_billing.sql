-- uses: arrivals
WITH first_days AS (
    SELECT row_id, packages, min(arrived_at)::DATE AS first_day FROM arrivals WHERE loc <> 'courier_store' GROUP BY ALL
), present AS (
    SELECT unnest(generate_series(first_day, DATE '2025-07-31', INTERVAL 1 DAY))::DATE AS day, packages
    FROM first_days
), days AS (
    SELECT day, sum(packages)::BIGINT AS packages FROM present GROUP BY day
)
SELECT day, packages, packages * 0.5::DOUBLE AS sqm, sqm * 29 AS charge,
    sum(charge) OVER (ORDER BY day) AS cumulative_charge
FROM days

-- uses: daily_occupancy_billing
SELECT strftime(day, '%Y-%m') AS year_month, count(*) AS days, sum(packages)::BIGINT AS package_days,
    sum(sqm) AS sqm_days, sum(charge) AS total_charge, avg(charge) AS avg_charge, max(charge) AS peak_charge,
    min(charge) AS lowest_charge
FROM daily_occupancy_billing
GROUP BY ALL

-- uses: area_ledger
WITH lines AS (
    SELECT year_month, warehouse, balance_sqm AS sqm_used, coalesce(area_rate, 20) AS rate,
        sqm_used * rate AS charge, utilisation_pct
    FROM area_ledger JOIN dim_location ON loc = warehouse
)
SELECT *, sum(charge) OVER (PARTITION BY year_month) AS month_total FROM lines
UNION ALL
SELECT year_month, 'TOTAL', sum(sqm_used), 0, sum(charge), 0, sum(charge) FROM lines GROUP BY year_month

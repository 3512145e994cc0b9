-- uses: case_visits, master_cases, report_days
WITH billed AS (
    SELECT sku, loc AS warehouse, year_month, count(*)::INTEGER AS billed_days, coalesce(cbm, 0) / 2.5 AS billed_sqm,
        coalesce(billing_rate, 25) * surcharge AS rate, dayofmonth(last_day(day)) AS month_days
    FROM case_visits v JOIN master_cases USING (row_id) JOIN dim_location USING (loc)
    JOIN report_days ON day >= arrived_at::DATE
        AND day <= greatest(arrived_at::DATE, coalesce(left_at::DATE - 1, DATE '9999-12-31'))
    WHERE v.kind = 'warehouse'
    GROUP BY ALL
)
SELECT * EXCLUDE (month_days), billed_sqm * rate * billed_days / month_days AS charge FROM billed

-- The months of the reporting period.
-- uses: report_days
SELECT year_month, max(day) AS month_end FROM report_days GROUP BY year_month

-- The days of the reporting period.
SELECT day::DATE AS day, strftime(day, '%Y-%m') AS year_month
FROM generate_series(DATE '2023-02-01', DATE '2025-07-31', INTERVAL 1 DAY) AS days(day)

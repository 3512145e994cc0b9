-- uses: case_measures
WITH banded AS (
    SELECT *, (1 + len(list_filter(if(measure = 'gw', [500, 1000, 2000, 5000], [5, 15, 30]),
        lambda upper_limit: measured >= upper_limit)))::INTEGER AS band
    FROM case_measures
)
SELECT measure, band, count(*) AS cases, 100 * count(*) / sum(count(*)) OVER (PARTITION BY measure) AS share_pct,
    min(measured) AS lowest, max(measured) AS highest, avg(measured) AS mean, sum(measured) AS total
FROM banded GROUP BY measure, band

-- uses: arrivals, report_months
WITH delivered AS (
    SELECT coalesce(m.year_month, 'Total') AS year_month,
        coalesce(sum(pkg) FILTER (loc = 'site_alder'), 0)::BIGINT AS in_site_alder,
        coalesce(sum(pkg) FILTER (loc = 'site_birch'), 0)::BIGINT AS in_site_birch,
        coalesce(sum(pkg) FILTER (loc = 'site_cedar'), 0)::BIGINT AS in_site_cedar,
        coalesce(sum(pkg) FILTER (loc = 'site_dune'), 0)::BIGINT AS in_site_dune
    FROM report_months m LEFT JOIN arrivals ON strftime(arrived_at, '%Y-%m') = m.year_month AND status_location = loc
    GROUP BY ROLLUP (m.year_month)
)
SELECT *,
    (sum(in_site_alder) OVER so_far)::BIGINT AS stock_site_alder,
    (sum(in_site_birch) OVER so_far)::BIGINT AS stock_site_birch,
    (sum(in_site_cedar) OVER so_far)::BIGINT AS stock_site_cedar,
    (sum(in_site_dune) OVER so_far)::BIGINT AS stock_site_dune
FROM delivered WINDOW so_far AS (PARTITION BY year_month = 'Total' ORDER BY year_month)

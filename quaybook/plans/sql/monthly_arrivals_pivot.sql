-- uses: arrivals, report_months
SELECT year_month,
    coalesce(sum(pkg) FILTER (loc = 'hazmat_store'), 0)::BIGINT AS hazmat_store,
    coalesce(sum(pkg) FILTER (loc = 'depot_central'), 0)::BIGINT AS depot_central,
    coalesce(sum(pkg) FILTER (loc = 'depot_indoor'), 0)::BIGINT AS depot_indoor,
    coalesce(sum(pkg) FILTER (loc = 'depot_quay'), 0)::BIGINT AS depot_quay,
    coalesce(sum(pkg) FILTER (loc = 'depot_yard'), 0)::BIGINT AS depot_yard,
    coalesce(sum(pkg) FILTER (loc = 'carrier_shed'), 0)::BIGINT AS carrier_shed,
    coalesce(sum(pkg) FILTER (loc = 'marine_base'), 0)::BIGINT AS marine_base,
    coalesce(sum(pkg) FILTER (loc = 'courier_store'), 0)::BIGINT AS courier_store,
    coalesce(sum(pkg) FILTER (loc = 'site_alder'), 0)::BIGINT AS site_alder,
    coalesce(sum(pkg) FILTER (loc = 'site_birch'), 0)::BIGINT AS site_birch,
    coalesce(sum(pkg) FILTER (loc = 'site_cedar'), 0)::BIGINT AS site_cedar,
    coalesce(sum(pkg) FILTER (loc = 'site_dune'), 0)::BIGINT AS site_dune
FROM report_months LEFT JOIN arrivals ON strftime(arrived_at, '%Y-%m') = year_month
GROUP BY year_month

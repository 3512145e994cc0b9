-- uses: warehouse_inbound, warehouse_transfers, warehouse_outbound, report_months
WITH moves AS (
    SELECT year_month, warehouse, packages AS came, 0 AS went FROM warehouse_inbound
    UNION ALL SELECT strftime(moved_at, '%Y-%m'), to_loc, packages, 0 FROM warehouse_transfers
    UNION ALL SELECT year_month, from_loc, 0, packages FROM warehouse_outbound
)
SELECT coalesce(m.year_month, 'Total') AS year_month,
    coalesce(sum(came) FILTER (warehouse = 'hazmat_store'), 0)::BIGINT AS in_hazmat_store,
    coalesce(sum(came) FILTER (warehouse = 'depot_central'), 0)::BIGINT AS in_depot_central,
    coalesce(sum(came) FILTER (warehouse = 'depot_indoor'), 0)::BIGINT AS in_depot_indoor,
    coalesce(sum(came) FILTER (warehouse = 'depot_quay'), 0)::BIGINT AS in_depot_quay,
    coalesce(sum(came) FILTER (warehouse = 'depot_yard'), 0)::BIGINT AS in_depot_yard,
    coalesce(sum(came) FILTER (warehouse = 'carrier_shed'), 0)::BIGINT AS in_carrier_shed,
    coalesce(sum(came) FILTER (warehouse = 'marine_base'), 0)::BIGINT AS in_marine_base,
    coalesce(sum(came) FILTER (warehouse = 'courier_store'), 0)::BIGINT AS in_courier_store,
    coalesce(sum(went) FILTER (warehouse = 'hazmat_store'), 0)::BIGINT AS out_hazmat_store,
    coalesce(sum(went) FILTER (warehouse = 'depot_central'), 0)::BIGINT AS out_depot_central,
    coalesce(sum(went) FILTER (warehouse = 'depot_indoor'), 0)::BIGINT AS out_depot_indoor,
    coalesce(sum(went) FILTER (warehouse = 'depot_quay'), 0)::BIGINT AS out_depot_quay,
    coalesce(sum(went) FILTER (warehouse = 'depot_yard'), 0)::BIGINT AS out_depot_yard,
    coalesce(sum(went) FILTER (warehouse = 'carrier_shed'), 0)::BIGINT AS out_carrier_shed,
    coalesce(sum(went) FILTER (warehouse = 'marine_base'), 0)::BIGINT AS out_marine_base,
    coalesce(sum(went) FILTER (warehouse = 'courier_store'), 0)::BIGINT AS out_courier_store,
    coalesce(sum(came), 0)::BIGINT AS total_in,
    coalesce(sum(went), 0)::BIGINT AS total_out
FROM report_months m LEFT JOIN moves ON moves.year_month = m.year_month
GROUP BY ROLLUP (m.year_month)

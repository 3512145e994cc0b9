-- uses: area_ledger
SELECT year_month,
    max(in_sqm) FILTER (warehouse = 'hazmat_store') AS in_hazmat_store,
    max(out_sqm) FILTER (warehouse = 'hazmat_store') AS out_hazmat_store,
    max(balance_sqm) FILTER (warehouse = 'hazmat_store') AS balance_hazmat_store,
    max(utilisation_pct) FILTER (warehouse = 'hazmat_store') AS util_hazmat_store,
    max(in_sqm) FILTER (warehouse = 'depot_central') AS in_depot_central,
    max(out_sqm) FILTER (warehouse = 'depot_central') AS out_depot_central,
    max(balance_sqm) FILTER (warehouse = 'depot_central') AS balance_depot_central,
    max(utilisation_pct) FILTER (warehouse = 'depot_central') AS util_depot_central,
    max(in_sqm) FILTER (warehouse = 'depot_indoor') AS in_depot_indoor,
    max(out_sqm) FILTER (warehouse = 'depot_indoor') AS out_depot_indoor,
    max(balance_sqm) FILTER (warehouse = 'depot_indoor') AS balance_depot_indoor,
    max(utilisation_pct) FILTER (warehouse = 'depot_indoor') AS util_depot_indoor,
    max(in_sqm) FILTER (warehouse = 'depot_quay') AS in_depot_quay,
    max(out_sqm) FILTER (warehouse = 'depot_quay') AS out_depot_quay,
    max(balance_sqm) FILTER (warehouse = 'depot_quay') AS balance_depot_quay,
    max(utilisation_pct) FILTER (warehouse = 'depot_quay') AS util_depot_quay,
    max(in_sqm) FILTER (warehouse = 'depot_yard') AS in_depot_yard,
    max(out_sqm) FILTER (warehouse = 'depot_yard') AS out_depot_yard,
    max(balance_sqm) FILTER (warehouse = 'depot_yard') AS balance_depot_yard,
    max(utilisation_pct) FILTER (warehouse = 'depot_yard') AS util_depot_yard,
    max(in_sqm) FILTER (warehouse = 'carrier_shed') AS in_carrier_shed,
    max(out_sqm) FILTER (warehouse = 'carrier_shed') AS out_carrier_shed,
    max(balance_sqm) FILTER (warehouse = 'carrier_shed') AS balance_carrier_shed,
    max(utilisation_pct) FILTER (warehouse = 'carrier_shed') AS util_carrier_shed,
    max(in_sqm) FILTER (warehouse = 'marine_base') AS in_marine_base,
    max(out_sqm) FILTER (warehouse = 'marine_base') AS out_marine_base,
    max(balance_sqm) FILTER (warehouse = 'marine_base') AS balance_marine_base,
    max(utilisation_pct) FILTER (warehouse = 'marine_base') AS util_marine_base,
    max(in_sqm) FILTER (warehouse = 'courier_store') AS in_courier_store,
    max(out_sqm) FILTER (warehouse = 'courier_store') AS out_courier_store,
    max(balance_sqm) FILTER (warehouse = 'courier_store') AS balance_courier_store,
    max(utilisation_pct) FILTER (warehouse = 'courier_store') AS util_courier_store
FROM area_ledger GROUP BY year_month

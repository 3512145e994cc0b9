-- uses: arrivals, warehouse_transfers
WITH moves AS (
    SELECT row_id, from_loc, to_loc, 'warehouse_transfer' AS move_type, moved_at, packages FROM warehouse_transfers
    UNION ALL
    SELECT w.row_id, w.loc, s.loc, 'warehouse_to_site', s.arrived_at, w.packages
    FROM arrivals w JOIN arrivals s ON s.row_id = w.row_id AND s.arrived_at > w.arrived_at
    WHERE w.kind = 'warehouse' AND s.kind = 'site'
        AND NOT EXISTS (SELECT 1 FROM warehouse_transfers t WHERE t.row_id = w.row_id AND t.from_loc = w.loc)
    QUALIFY row_number() OVER (PARTITION BY w.row_id ORDER BY w.loc_pos, s.arrived_at, s.loc_pos) = 1
)
SELECT row_id, from_loc, to_loc, move_type, moved_at, strftime(moved_at, '%Y-%m') AS year_month, packages
FROM moves

-- uses: arrivals
SELECT a.row_id, from_loc, to_loc, a.case_no, a.arrived_at AS moved_at, a.packages
FROM (SELECT DISTINCT * FROM transfer_routes)
JOIN arrivals a ON a.loc = from_loc
JOIN arrivals b ON b.loc = to_loc AND b.row_id = a.row_id
WHERE a.arrived_at::DATE = b.arrived_at::DATE AND a.priority > b.priority

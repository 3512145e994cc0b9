-- uses: pool_members
SELECT shipment_code AS packing_code, count(*) AS lines, coalesce(sum(pkg), 0)::BIGINT AS packages,
    round(coalesce(sum(gw) FILTER (isfinite(gw)), 0), 6) AS total_gw,
    round(coalesce(sum(cbm) FILTER (isfinite(cbm)), 0), 6) AS total_cbm,
    min(received_at) AS first_received_at
FROM packing_lines ANTI JOIN pool_members USING (packing_id)
GROUP BY shipment_code

-- uses: master_cases
SELECT ['vendor_flow', 'vendor', 'flow', 'total'][grouping(vendor, flow_code) + 1] AS grain, vendor, flow_code,
    count(*) AS cases, 100 * count(*) / (SELECT count(*) FROM master_cases) AS share_pct, sum(pkg)::BIGINT AS packages,
    sum(gw) AS total_gw, sum(cbm) AS total_cbm, avg(gw) AS avg_gw, avg(cbm) AS avg_cbm, min(gw) AS min_gw,
    max(gw) AS max_gw
FROM master_cases GROUP BY CUBE (vendor, flow_code) HAVING count(*) > 0

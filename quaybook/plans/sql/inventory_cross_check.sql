-- uses: arrivals
WITH declared AS (
    SELECT status_location AS loc, last_day(arrived_at) AS month_end, sum(pkg) AS pkg
    FROM arrivals a
    WHERE status_location IS NOT NULL
        AND a.loc = (SELECT loc FROM arrivals GROUP BY loc, loc_pos ORDER BY count(*) DESC, loc_pos LIMIT 1)
    GROUP BY ALL
), arrived AS (
    SELECT loc, last_day(arrived_at) AS month_end, sum(pkg) AS pkg FROM arrivals GROUP BY ALL
)
SELECT loc, month_end, coalesce(declared.pkg, 0)::BIGINT AS status_packages,
    coalesce(arrived.pkg, 0)::BIGINT AS arrived_packages, least(status_packages, arrived_packages) AS verified_packages,
    status_packages - arrived_packages AS difference, abs(difference) > 10 AS discrepancy
FROM declared FULL JOIN arrived USING (loc, month_end)

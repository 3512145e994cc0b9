-- uses: master_build
SELECT coalesce(match_status, 'NO_DATA') AS match_status, count(*) AS cases,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM master_build GROUP BY 1

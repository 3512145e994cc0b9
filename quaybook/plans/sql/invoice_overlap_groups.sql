-- uses: billed_codes, pool_members
WITH RECURSIVE linked AS (
    SELECT DISTINCT a.invoice_code, b.invoice_code AS other FROM pool_members a JOIN pool_members b USING (packing_id)
), reached AS (
    SELECT invoice_code, other FROM linked
    UNION
    SELECT r.invoice_code, l.other FROM reached r JOIN linked l ON l.invoice_code = r.other
), grouped AS (
    SELECT invoice_code, min(other) AS group_code FROM reached GROUP BY invoice_code
), packed AS (
    SELECT group_code, coalesce(sum(pkg), 0)::BIGINT AS group_pool_pkgs
    FROM (SELECT DISTINCT group_code, packing_id FROM grouped JOIN pool_members USING (invoice_code))
    JOIN packing_lines USING (packing_id) GROUP BY group_code
)
SELECT invoice_code, group_code, count(*) OVER (PARTITION BY group_code) AS group_size,
    (sum(billed_pkgs) OVER (PARTITION BY group_code))::BIGINT AS group_billed_pkgs, group_pool_pkgs,
    group_billed_pkgs > group_pool_pkgs AS overbilled
FROM grouped JOIN billed_codes USING (invoice_code) JOIN packed USING (group_code)

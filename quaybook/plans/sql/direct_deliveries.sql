-- uses: arrivals, case_flow_codes
SELECT row_id, loc AS site, case_no, arrived_at AS delivered_at, strftime(arrived_at, '%Y-%m') AS year_month,
    a.packages
FROM arrivals a JOIN case_flow_codes USING (row_id)
WHERE flow_code = 1 AND kind = 'site'

-- uses: master_cases
SELECT final_location, flow_code, count(*) AS cases FROM master_cases GROUP BY ALL

-- uses: stocked_cases
SELECT final_location, first_seen, last_seen, count(*) AS cases FROM stocked_cases GROUP BY ALL

-- uses: master_cases
SELECT sku, step_id, flow_code, event_type, coalesce(event_loc, final_location) AS event_loc,
    DATE '2024-01-01' + day_offset AS event_date, coalesce(cbm, 0) AS cbm, is_inbound, is_outbound
FROM master_cases JOIN flow_steps USING (flow_code)

-- uses: billing_event_timeline
SELECT event_loc,
    count(DISTINCT sku) FILTER (is_inbound) AS in_skus, round(coalesce(sum(cbm) FILTER (is_inbound), 0), 4) AS in_cbm,
    count(DISTINCT sku) FILTER (is_outbound) AS out_skus,
    round(coalesce(sum(cbm) FILTER (is_outbound), 0), 4) AS out_cbm,
    in_skus - out_skus AS net_skus, round(in_cbm - out_cbm, 4) AS net_cbm
FROM billing_event_timeline
WHERE is_inbound OR is_outbound
GROUP BY event_loc

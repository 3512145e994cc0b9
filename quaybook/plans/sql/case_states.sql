-- Every state of a SKU in order: its master row, if any, and then its revisions.
-- uses: master_cases, skus
WITH states AS (
    SELECT sku, code_norm, vendor, pkg, gw, cbm, sqm, final_location, NULL::BIGINT AS revision_id,
        NULL::TIMESTAMP AS revised_at
    FROM master_cases
    UNION ALL
    SELECT sku,
        nullif(regexp_replace(regexp_replace(upper(shipment_code), '[\s\v\x85\pZ]', '', 'g'), '-+', '-', 'g'), ''),
        vendor, pkg, if(isfinite(gw), gw, NULL), if(isfinite(cbm), cbm, NULL), if(isfinite(sqm), sqm, NULL),
        coalesce(status_location, 'Unknown'), revision_id, revised_at
    FROM case_revisions JOIN skus USING (case_no)
)
SELECT *, row_number() OVER in_order AS state_no, lead(sku) OVER in_order IS NULL AS is_last
FROM states
WINDOW in_order AS (PARTITION BY sku ORDER BY revision_id IS NOT NULL, revised_at NULLS FIRST, revision_id)

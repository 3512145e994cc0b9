-- One row per invoice code with what its lines bill and the segments of its first full code.
-- uses: invoice_code_expansion
WITH billed AS (
    SELECT shipment_code AS invoice_code, coalesce(sum(pkgs), 0)::BIGINT AS billed_pkgs,
        round(coalesce(sum(weight_kg) FILTER (isfinite(weight_kg)), 0), 6) AS billed_gw,
        round(coalesce(sum(cbm) FILTER (isfinite(cbm)), 0), 6) AS billed_cbm,
        min(line_id) AS first_line_id, first(warehouse ORDER BY line_id) FILTER (warehouse IS NOT NULL) AS warehouse
    FROM invoice_lines WHERE shipment_code IS NOT NULL GROUP BY shipment_code
), split AS (
    SELECT invoice_code, list_filter(
        string_split(regexp_replace(upper(full_code), '[^\pL\pN_-]', '', 'g'), '-'),
        lambda piece: piece <> '') AS pieces
    FROM invoice_code_expansion WHERE is_first
)
SELECT billed.*, pieces, pieces[3] AS vendor_code, coalesce(tier, 'NO_DATA') AS vendor_type,
    nullif(regexp_replace(regexp_replace(upper(invoice_code), '[\s\v\x85\pZ]', '', 'g'), '-+', '-', 'g'), '')
        AS code_norm
FROM billed LEFT JOIN split USING (invoice_code) LEFT JOIN vendor_codes v ON v.vendor_code = pieces[3]

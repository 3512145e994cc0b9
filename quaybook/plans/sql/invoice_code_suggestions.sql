-- uses: packing_code_segments
WITH typed AS (
    SELECT DISTINCT shipment_code AS invoice_code,
        regexp_replace(regexp_replace(upper(shipment_code), '[^\pL\pN_-]', '', 'g'), '-+', '-', 'g') AS clean_code
    FROM invoice_lines WHERE NOT contains(shipment_code, ',')
), known AS (
    SELECT DISTINCT clean_code AS code FROM packing_code_segments
), mistyped AS (
    SELECT * FROM typed WHERE clean_code <> '' AND clean_code NOT IN (SELECT code FROM known)
), nearest AS (
    SELECT invoice_code, code AS suggested_code, levenshtein(clean_code, code)::INTEGER AS distance,
        greatest(length(clean_code), length(code)) AS longer
    FROM mistyped JOIN known ON nullif(regexp_extract(clean_code, '^-?([^-]+-[^-]+-[^-]+)', 1), '')
        = regexp_extract(code, '^-?([^-]+-[^-]+-[^-]+)', 1)
    WHERE 10 * distance <= longer
    QUALIFY row_number() OVER (PARTITION BY invoice_code ORDER BY distance, code) = 1
)
SELECT invoice_code, clean_code, suggested_code, distance, 1 - distance / longer AS similarity
FROM mistyped LEFT JOIN nearest USING (invoice_code)

-- uses: invoice_validation, master_cases
WITH tokens AS (
    SELECT invoice_code, err_gw, err_cbm, trim(split_part(invoice_code, ',', 1)) AS first_token,
        trim(unnest(string_split(invoice_code, ','))) AS token,
        generate_subscripts(string_split(invoice_code, ','), 1) AS token_no
    FROM invoice_validation WHERE match_status = 'FAIL' AND regexp_full_match(invoice_code, '[0-9, ]+')
), quoted AS (
    SELECT *, CASE WHEN token_no = 1 THEN nullif(token, '') WHEN length(token) = 2 THEN left(first_token, 2) || token
        WHEN length(token) > 2 THEN token END AS digits,
        repeat('0', 4 - length(digits)) || digits AS short_code
    FROM tokens
)
SELECT DISTINCT invoice_code, sku, short_code, vendor, final_location, err_gw, err_cbm
FROM quoted JOIN master_cases ON short_code = regexp_extract(sku, '[A-Z]([0-9]{4})', 1)

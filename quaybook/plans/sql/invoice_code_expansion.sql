WITH codes AS (
    SELECT DISTINCT shipment_code AS invoice_code, if(contains(shipment_code, ','),
        list_filter(string_split(replace(shipment_code, ' ', ''), ','), lambda token: token <> ''),
        [shipment_code]) AS tokens
    FROM invoice_lines WHERE shipment_code IS NOT NULL
), tokens AS (
    SELECT invoice_code, tokens[1] AS first_token, unnest(tokens) AS token FROM codes
), parsed AS (
    SELECT *, regexp_extract(first_token, '^([^-]+-[^-]+-[^-]+-)[0-9]+(-[A-Za-z0-9]+|)$', ['stem', 'suffix']) AS head,
        regexp_extract(token, '^0*([0-9]+)(-[A-Za-z0-9]+|)$', ['digits', 'suffix']) AS own
    FROM tokens
)
SELECT invoice_code,
    if(head.stem = '' OR own.digits = '', token, head.stem || repeat('0', 4 - length(own.digits)) || own.digits
        || if(own.suffix = '', head.suffix, own.suffix)) AS full_code,
    bool_or(token = first_token) AS is_first
FROM parsed GROUP BY ALL

WITH cleaned AS (
    SELECT packing_id, loc,
        regexp_replace(regexp_replace(upper(coalesce(shipment_code, '')), '[^\pL\pN_-]', '', 'g'), '-+', '-', 'g')
            AS clean_code,
        list_filter(string_split(clean_code, '-'), lambda piece: piece <> '') AS pieces,
        upper(regexp_replace(vendor_code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS typed_vendor,
        if(typed_vendor NOT IN ('', 'NAN', 'NONE'), typed_vendor, pieces[3]) AS seg3
    FROM packing_lines
)
SELECT packing_id, clean_code, pieces[1] AS seg1, pieces[2] AS seg2, seg3, pieces[4] AS seg4, pieces[5] AS seg5,
    nullif(regexp_replace(regexp_extract(pieces[4], '[0-9]+$'), '^0+([0-9])', '\1'), '') AS code_number,
    coalesce(tier, 'NO_DATA') AS vendor_type,
    coalesce((
        SELECT arg_min(storage_class, list_position(['Indoor', 'Outdoor', 'Site', 'Dangerous'], storage_class))
        FROM dim_location d WHERE contains(lower(c.loc), lower(d.loc))
    ), 'Unknown') AS storage_class
FROM cleaned c LEFT JOIN vendor_codes ON vendor_code = seg3

-- The address parts of each point's latest usable reply.
SELECT forecast_site_code, latitude, longitude, parts['town'] AS town, parts['city'] AS city,
       parts['village'] AS village, parts['county'] AS county,
       parts['state_district'] AS state_district, parts['state'] AS state,
       parts['postcode'] AS postcode
FROM usable_replies
LEFT JOIN (
    SELECT reply_id, map_from_entries(list((field_name, field_value))) AS parts
    FROM reply_fields
    GROUP BY ALL
) USING (reply_id)
QUALIFY row_number() OVER (
    PARTITION BY forecast_site_code, latitude, longitude
    ORDER BY received_at DESC, reply_id DESC) = 1

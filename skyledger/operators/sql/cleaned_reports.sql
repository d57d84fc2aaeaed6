-- Every row of the feed, with markers as null and text stripped.
SELECT * EXCLUDE (observation_date, site_name, region, country),
       regexp_replace(COLUMNS('date|name|region|country'),
                      '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
FROM unmarked_reports

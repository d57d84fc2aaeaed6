SELECT report_id,
       list_aggregate(
           [upper(run[1]) || lower(run[2:])
            FOR run IN regexp_extract_all(site_name, '[A-Za-z]+|[^A-Za-z]+')],
           'string_agg', '') AS site_name
FROM valid_reports

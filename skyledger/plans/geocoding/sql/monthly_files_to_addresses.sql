SELECT batch_id, if(answered, 'addressed', 'unanswered') AS outcome, 0::BIGINT AS logged_faults,
       forecast_site_code, latitude, longitude, locality, region, country, postcode
FROM (SELECT DISTINCT batch_id, forecast_site_code, latitude, longitude FROM curated_batches)
LEFT JOIN (
    SELECT forecast_site_code, latitude, longitude, concat(town, city, village) AS locality,
           coalesce(state_district, county, '') AS region, state AS country, postcode,
           true AS answered
    FROM reply_parts
) USING (forecast_site_code, latitude, longitude)
UNION ALL BY NAME
SELECT batch_id, 'rejected' AS outcome, count(*) AS logged_faults
FROM (
    SELECT batch_id, file_name, line_no, column_name FROM failed_checks
    UNION
    SELECT batch_id, file_name, NULL, NULL FROM file_audits WHERE status <> 'ok'
)
GROUP BY batch_id

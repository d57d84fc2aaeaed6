-- The rows without a failed column, typed. Redeliveries stay.
SELECT report_id, unnest(good), received_at
FROM (
    SELECT * REPLACE (struct_update(good, region := region, country := country) AS good)
    FROM checked_reports
    WHERE failed_columns = ''
)

SELECT batch_id, records, coalesce(bad_records, 0) AS bad_records,
       coalesce(bad_cells, 0) AS bad_cells, bad_cells IS NULL AS passed
FROM (
    SELECT batch_id, sum(data_rows)::BIGINT AS records
    FROM file_audits
    GROUP BY batch_id
    HAVING bool_and(status = 'ok')
)
LEFT JOIN (
    SELECT batch_id, count(DISTINCT (file_name, line_no)) AS bad_records,
           count(DISTINCT (file_name, line_no, column_name)) AS bad_cells
    FROM failed_checks
    GROUP BY batch_id
) USING (batch_id)

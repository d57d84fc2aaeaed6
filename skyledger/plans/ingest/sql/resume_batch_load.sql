WITH credited AS (
    SELECT min({batch_id: batch_id, file_name: file_name}) AS source,
           * EXCLUDE (batch_id, file_name)
    FROM curated_files
    WHERE batch_id IN (SELECT batch_id FROM batch_statuses WHERE status = 'stored')
    GROUP BY ALL
)
SELECT f.batch_id, f.file_name, if(s.status = 'stored', 'loaded', 'rejected') AS outcome,
       count(source) AS added_rows
FROM file_audits f
JOIN batch_statuses s USING (batch_id)
LEFT JOIN credited ON source.batch_id = f.batch_id AND source.file_name = f.file_name
GROUP BY ALL

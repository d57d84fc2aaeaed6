SELECT DISTINCT * EXCLUDE (file_name)
FROM curated_files
WHERE batch_id IN (SELECT batch_id FROM batch_statuses WHERE status = 'stored')

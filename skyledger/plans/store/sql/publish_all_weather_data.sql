SELECT * FROM curated_rows
UNION
SELECT * EXCLUDE (batch_id) FROM curated_batches

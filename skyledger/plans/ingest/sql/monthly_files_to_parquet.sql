SELECT * FROM curated_batches

SELECT * FROM curated_rows

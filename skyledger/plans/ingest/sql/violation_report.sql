SELECT * EXCLUDE (kind) FROM failed_checks

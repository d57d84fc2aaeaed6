SELECT * EXCLUDE (rule_name, kind) FROM failed_checks WHERE rule_name = 'format'

SELECT * EXCLUDE (rule_name, kind) FROM failed_checks WHERE rule_name = 'type' AND kind = 'whole'

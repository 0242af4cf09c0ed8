SELECT * FROM $check_results WHERE ends_with(check_name, '_reconciliation')

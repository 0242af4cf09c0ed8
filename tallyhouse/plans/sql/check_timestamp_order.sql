SELECT * FROM $check_results WHERE contains(check_name, '_not_before_')

SELECT * EXCLUDE (run_number) FROM $check_runs WHERE run_number = 2

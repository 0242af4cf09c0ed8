SELECT * FROM $check_results WHERE category = 'cardinality'

SELECT * FROM $check_results WHERE category IN ('completeness', 'uniqueness')

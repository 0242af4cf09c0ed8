SELECT (row_number() OVER (ORDER BY category, check_name))::INTEGER AS position,
    * EXCLUDE (total_rows)
FROM $check_results WHERE status <> 'passed'

SELECT run_number, status, count(*) AS check_count FROM $check_runs GROUP BY ALL

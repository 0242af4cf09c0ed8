SELECT check_name, earlier.status AS previous_status,
    earlier.affected_rows AS previous_affected_rows, earlier.total_rows AS previous_total_rows,
    later.status, later.affected_rows, later.total_rows,
    CASE WHEN later.affected_rate > earlier.affected_rate THEN 'worse'
        WHEN later.affected_rate < earlier.affected_rate THEN 'better' ELSE 'same' END AS trend
FROM $check_runs AS earlier JOIN $check_runs AS later USING (check_name)
WHERE earlier.run_number = 1 AND later.run_number = 2

SELECT stem || '_not_null' AS check_name, 'completeness' AS category,
    IF(affected_rows = 0, 'passed', 'failed') AS status, affected_rows, total_rows,
    affected_rows / greatest(total_rows, 1) AS affected_rate
FROM (
    SELECT stem, count(*) FILTER (NOT has_key) AS affected_rows, count(key) AS total_rows
    FROM $key_names LEFT JOIN $keyed_rows USING (table_name)
    GROUP BY stem
)

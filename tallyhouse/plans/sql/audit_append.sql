SELECT run_number, table_name, column_name, count(row_id) AS row_count,
    count(row_id) - count(value) AS null_count,
    count(value) FILTER (NOT $populated(value)) AS empty_count,
    (null_count + empty_count) / nullif(row_count, 0) AS missing_rate,
    lag(missing_rate) OVER (PARTITION BY table_name, column_name ORDER BY run_number)
        AS previous_missing_rate
FROM (SELECT *, unnest([1, 2]) AS run_number FROM $raw_columns)
LEFT JOIN (SELECT * FROM $runs JOIN $cells ON _loaded_at < sees_until)
    USING (run_number, table_name, column_name)
GROUP BY run_number, table_name, column_name

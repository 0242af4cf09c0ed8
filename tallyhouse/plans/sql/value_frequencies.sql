SELECT table_name, column_name, value, count(*) AS value_count,
    value_count / row_count AS value_rate,
    (row_number() OVER (in_column ORDER BY value_count DESC, value))::INTEGER AS position
FROM $cells JOIN $table_profile USING (table_name)
WHERE value IS NOT NULL
GROUP BY table_name, column_name, value, row_count
WINDOW in_column AS (PARTITION BY table_name, column_name)
QUALIFY position <= 10 AND count(*) OVER in_column <= 50

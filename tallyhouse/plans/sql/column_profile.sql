SELECT table_name, column_name,
    count(row_id) AS row_count,
    count(row_id) FILTER (value IS NULL) AS null_count,
    count(value) FILTER (NOT $populated(value)) AS empty_count,
    min(value) AS minimum_value, max(value) AS maximum_value,
    min(length(value)) AS minimum_length, max(length(value)) AS maximum_length
FROM $raw_columns LEFT JOIN $cells USING (table_name, column_name)
GROUP BY table_name, column_name

SELECT table_name, column_name, target_type,
    count(*) FILTER ($populated(value)) AS populated_count,
    count(parsed) AS valid_count,
    count(*) FILTER (invalid) AS invalid_count,
    arg_min(parsed, rank) AS minimum_value, arg_max(parsed, rank) AS maximum_value
FROM $raw_columns LEFT JOIN $parsed_cells USING (table_name, column_name, target_type)
WHERE target_type IS NOT NULL
GROUP BY table_name, column_name, target_type

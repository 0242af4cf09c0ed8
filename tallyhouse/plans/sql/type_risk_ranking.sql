SELECT (row_number() OVER (ORDER BY -invalid_count, table_name, column_name))::INTEGER AS position,
    table_name, column_name, target_type, populated_count, invalid_count,
    valid_count / nullif(populated_count, 0) AS valid_rate
FROM $type_compatibility

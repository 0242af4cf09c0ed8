SELECT (row_number() OVER (ORDER BY -missing_rate, table_name, column_name))::INTEGER AS position,
    table_name, column_name, null_count, empty_count, missing_rate
FROM (SELECT *, (null_count + empty_count) / row_count AS missing_rate FROM $column_profile)
WHERE row_count > 0 AND missing_rate > 0
QUALIFY position <= 30

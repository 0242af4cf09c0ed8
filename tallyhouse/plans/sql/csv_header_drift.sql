WITH files AS (
    SELECT * FROM $parsed_files
    WHERE status = 'ok'
        AND source_name IN ('orders', 'order_items', 'order_payments', 'order_reviews')
), wanted AS (
    SELECT file_path, source_name, column_name, place::INTEGER AS expected_position
    FROM files JOIN $raw_columns ON table_name = source_name
), found AS (
    SELECT file_path, source_name, unnest(header) AS column_name,
        generate_subscripts(header, 1)::INTEGER AS actual_position
    FROM files
)
SELECT file_path, source_name, column_name,
    CASE WHEN actual_position IS NULL THEN 'missing' WHEN expected_position IS NULL THEN 'added'
        ELSE 'moved' END AS change,
    expected_position, actual_position
FROM wanted FULL JOIN found USING (file_path, source_name, column_name)
WHERE expected_position IS DISTINCT FROM actual_position

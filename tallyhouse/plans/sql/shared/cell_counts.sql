SELECT table_name, row_count, column_count,
    count(row_id) - count(value) AS null_cells,
    count(*) FILTER (text = '') AS blank_cells,
    count(*) FILTER (invalid) AS invalid_cells
FROM $table_profile LEFT JOIN $parsed_cells USING (table_name)
GROUP BY table_name, row_count, column_count

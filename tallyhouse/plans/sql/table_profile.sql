SELECT table_name, count(cells) AS row_count, column_count
FROM $raw_tables LEFT JOIN $raw_rows USING (table_name)
GROUP BY table_name, column_count

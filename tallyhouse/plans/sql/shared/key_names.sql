SELECT table_name, table_name || '_' || string_agg(column_name, '_and_' ORDER BY place) AS stem
FROM $raw_columns JOIN $raw_tables USING (table_name)
WHERE place <= key_width
GROUP BY table_name

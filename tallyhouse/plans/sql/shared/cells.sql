SELECT row_id, table_name, column_name, place, target_type, cells[place] AS value,
    cells[1] AS record_id, _source_file, _loaded_at
FROM $numbered_rows JOIN $raw_columns USING (table_name)

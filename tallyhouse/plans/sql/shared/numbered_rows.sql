SELECT row_number() OVER (ORDER BY table_name, _source_file, _loaded_at, cells) AS row_id, *
FROM $raw_rows

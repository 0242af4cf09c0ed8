SELECT model, column_name, record_id, _source_file
FROM $tested_cells
WHERE test_kind = 'not_null' AND value IS NULL

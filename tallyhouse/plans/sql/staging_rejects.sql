SELECT 'stg_' || table_name AS model, column_name,
    IF(column_name = 'review_creation_date', 'DATE', target_type) AS target_type,
    value AS raw_value, record_id, _source_file
FROM $bad_cells

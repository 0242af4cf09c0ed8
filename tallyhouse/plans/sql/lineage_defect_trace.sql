SELECT table_name, _source_file, count(*) AS row_count,
    count(*) FILTER (NOT has_key) AS missing_key_rows,
    count(*) FILTER (row_id IN (SELECT row_id FROM $parsed_cells WHERE invalid)) AS invalid_rows,
    max(_loaded_at) AS last_loaded_at
FROM $keyed_rows
GROUP BY table_name, _source_file

SELECT file_path, source_name, status,
    IF(status = 'ok', len(header)::INTEGER, NULL) AS column_count,
    IF(status = 'ok', len(records), NULL) AS record_count
FROM $parsed_files
WHERE source_name IS NOT NULL

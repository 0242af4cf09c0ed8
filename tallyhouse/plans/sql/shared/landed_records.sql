SELECT file_path, source_name, delivered_at, header, map(header, unnest(records)) AS record
FROM $parsed_files
WHERE status = 'ok'

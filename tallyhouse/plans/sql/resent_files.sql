SELECT file_path, source_name,
    first_value(file_path) OVER (
        PARTITION BY source_name, file_text ORDER BY delivered_at, file_path
    ) AS original_path,
    sha256(file_text) AS sha256
FROM landed_files
WHERE source_name IS NOT NULL AND file_text <> ''
QUALIFY file_path <> original_path

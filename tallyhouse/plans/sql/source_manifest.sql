SELECT row_number() OVER (ORDER BY file_path) AS position, file_path, sha256(file_text) AS sha256
FROM landed_files
WHERE ends_with(file_path, '.csv')

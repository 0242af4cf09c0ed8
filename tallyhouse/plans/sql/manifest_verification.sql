SELECT file_path,
    CASE WHEN expected_sha256 IS NULL THEN 'added' WHEN actual_sha256 IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    expected_sha256, actual_sha256
FROM (SELECT file_path, sha256(file_text) AS expected_sha256 FROM landed_files)
FULL JOIN (SELECT file_path, sha256(file_text) AS actual_sha256 FROM rescanned_files)
    USING (file_path)
WHERE ends_with(file_path, '.csv') AND expected_sha256 IS DISTINCT FROM actual_sha256

WITH split AS (
    SELECT *, list_filter(
        list_transform(
            regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', ''), '("[^"]*"|[^"\n])+\n?'),
            lambda line: regexp_replace(line, '\r?\n\z', '')),
        lambda line: line <> '') AS lines
    FROM landed_files
), parsed AS (
    SELECT *, list_transform(lines, lambda line: list_transform(
        regexp_extract_all(',' || line, ',(("[^"]*")+|[^,]*)'),
        lambda field: nullif(IF(field[2] = '"', replace(field[3:-2], '""', '"'), field[2:]), '')
    )) AS records, records[1] AS header
    FROM split
)
SELECT file_path, drop_id, source_name, delivered_at, header, records[2:] AS records,
    CASE WHEN (length(file_text) - length(replace(file_text, '"', ''))) % 2 = 1 THEN 'malformed'
        WHEN len(lines) = 0 THEN 'empty'
        WHEN list_bool_and(list_transform(lines,
                lambda line: regexp_full_match(',' || line, '(,(("[^"]*")+|[^,"]*))+')))
            AND list_unique(header) = len(header)
            AND list_unique(list_transform(records, lambda record: len(record))) = 1
        THEN 'ok' ELSE 'malformed' END AS status
FROM parsed

-- Every cell, trimmed and parsed as its column's type. `rank` orders the parsed values.
SELECT *,
    CASE target_type
        WHEN 'INTEGER' THEN $as_int(text)::VARCHAR
        WHEN 'DECIMAL(18,2)' THEN $as_decimal(text)::VARCHAR
        WHEN 'DOUBLE' THEN $as_double(text)::VARCHAR
        WHEN 'BOOLEAN' THEN $as_boolean(text)::VARCHAR
        WHEN 'DATE' THEN $as_timestamp(text)::DATE::VARCHAR
        WHEN 'TIMESTAMP' THEN $as_timestamp(text)::VARCHAR
    END AS parsed,
    (try_cast(parsed AS DOUBLE), parsed) AS rank,
    target_type IS NOT NULL AND $populated(value) AND parsed IS NULL AS invalid
FROM (SELECT *, $trimmed(value) AS text FROM $cells)

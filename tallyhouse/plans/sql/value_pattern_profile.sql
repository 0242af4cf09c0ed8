SELECT table_name, column_name,
    regexp_replace(regexp_replace(value, '[A-Za-z]+', 'A', 'g'), '[0-9]+', '9', 'g') AS pattern,
    count(*) AS value_count, count(parsed) AS valid_count, min(value) AS example
FROM $parsed_cells
WHERE target_type IS NOT NULL AND value IS NOT NULL
GROUP BY ALL

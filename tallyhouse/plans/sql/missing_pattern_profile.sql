SELECT table_name, coalesce(missing, '') AS missing_columns, count(*) AS row_count
FROM (
    SELECT table_name,
        string_agg(column_name, ',' ORDER BY place) FILTER (NOT $populated(value)) AS missing
    FROM $cells
    GROUP BY table_name, row_id
)
GROUP BY ALL

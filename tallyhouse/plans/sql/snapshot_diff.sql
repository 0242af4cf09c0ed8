WITH ranked AS (
    SELECT run_number, row_id
    FROM $runs JOIN $keyed_rows ON _loaded_at < sees_until
    WHERE has_key AND table_name IN ('customers', 'orders', 'products')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_number, table_name, key
        ORDER BY _loaded_at DESC, list_transform(cells, lambda cell: coalesce('+' || cell, '')) DESC
    )
), compared AS (
    SELECT table_name, record_id, column_name, place, min(run_number) = 2 AS added,
        max(value) FILTER (run_number = 1) IS DISTINCT FROM max(value) FILTER (run_number = 2)
            AS differs
    FROM ranked JOIN $cells USING (row_id)
    GROUP BY table_name, record_id, column_name, place
)
SELECT table_name, record_id, IF(added, 'added', 'changed') AS change,
    string_agg(column_name, ',' ORDER BY place) FILTER (NOT added) AS changed_columns
FROM compared
WHERE differs
GROUP BY table_name, record_id, added

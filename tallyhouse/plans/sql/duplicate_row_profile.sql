WITH keys AS (
    SELECT table_name, count(*) AS copies, count(DISTINCT cells) AS variants
    FROM $keyed_rows WHERE has_key GROUP BY table_name, key
), key_counts AS (
    SELECT table_name, count(*) FILTER (copies > 1) AS repeated_keys,
        count(*) FILTER (variants > 1) AS conflicting_keys
    FROM $raw_tables LEFT JOIN keys USING (table_name)
    WHERE key_width IS NOT NULL GROUP BY table_name
)
SELECT table_name, count(cells) AS row_count, count(DISTINCT cells) AS distinct_rows,
    row_count - distinct_rows AS surplus_rows, repeated_keys, conflicting_keys
FROM $raw_tables LEFT JOIN $raw_rows USING (table_name) LEFT JOIN key_counts USING (table_name)
GROUP BY table_name, repeated_keys, conflicting_keys

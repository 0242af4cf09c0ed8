SELECT *, cells[:key_width] AS key,
    list_bool_and(list_transform(key, lambda part: $populated(part))) AS has_key
FROM $numbered_rows JOIN $raw_tables USING (table_name)
WHERE key_width IS NOT NULL

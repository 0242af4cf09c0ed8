WITH candidates AS (
    SELECT table_name, column_name FROM $raw_columns
    WHERE regexp_matches(column_name, '(_id|_zip_code_prefix)\z') AND column_name <> 'order_item_id'
), held AS (
    SELECT DISTINCT table_name, column_name, value
    FROM candidates JOIN $cells USING (table_name, column_name) WHERE $populated(value)
)
SELECT child.table_name AS child_table, child.column_name AS child_column,
    parent.table_name AS parent_table, parent.column_name AS parent_column,
    count(theirs.value) / nullif(count(own.value), 0) AS containment
FROM candidates AS child JOIN candidates AS parent ON child.table_name <> parent.table_name
LEFT JOIN held AS own ON own.table_name = child.table_name AND own.column_name = child.column_name
LEFT JOIN held AS theirs ON theirs.table_name = parent.table_name
    AND theirs.column_name = parent.column_name AND theirs.value = own.value
GROUP BY ALL

WITH held AS (
    SELECT table_name, column_name, value, lower($trimmed(value)) AS tidied, count(*) AS held_by
    FROM $cells WHERE $populated(value) GROUP BY ALL
)
SELECT child_table, link.column_name, parent_table, child.value,
    min(parent.value) AS parent_value, min(child.held_by) AS child_rows
FROM $links AS link
JOIN held AS child ON child.table_name = child_table AND child.column_name = link.column_name
JOIN held AS parent ON parent.table_name = parent_table AND parent.column_name = link.column_name
    AND parent.tidied = child.tidied
GROUP BY child_table, link.column_name, parent_table, child.value
HAVING count(*) = 1 AND parent_value <> child.value

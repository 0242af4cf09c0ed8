WITH per_value AS (
    SELECT child_table, link.column_name, parent_table,
        count(*) FILTER (table_name = child_table) AS children,
        count(*) FILTER (table_name = parent_table) AS parents
    FROM $links AS link LEFT JOIN (SELECT * FROM $cells WHERE $populated(value)) AS cell
        ON cell.column_name = link.column_name
    GROUP BY child_table, link.column_name, parent_table, value
)
SELECT child_table, column_name, parent_table,
    sum(children)::BIGINT AS child_rows,
    sum(children * sign(parents))::BIGINT AS matched_child_rows,
    sum(children * parents)::BIGINT AS joined_rows,
    count(*) FILTER (parents > 0 AND children = 0) AS childless_parent_keys,
    max(children) AS max_children, max(parents) AS max_parents
FROM per_value
GROUP BY ALL

SELECT child.model, child.column_name, 'stg_' || parent_table AS parent_model, child.value,
    child.record_id, child._source_file
FROM $tested_cells AS child
JOIN $links AS link ON 'stg_' || child_table = child.model AND link.column_name = child.column_name
ANTI JOIN $staged_cells AS parent
    ON parent.model = 'stg_' || parent_table AND parent.column_name = child.column_name
    AND parent.value = child.value
WHERE test_kind = 'relationships' AND child.value IS NOT NULL

SELECT 'stg_' || table_name AS model, IF(count(row_id) = 0, 'built', 'error') AS status,
    IF(count(row_id) = 0, row_count, NULL) AS published_rows,
    string_agg(DISTINCT column_name, ',' ORDER BY column_name) AS bad_columns
FROM $table_profile LEFT JOIN $bad_cells USING (table_name)
WHERE table_name NOT IN ('closed_deals', 'marketing_qualified_leads')
GROUP BY table_name, row_count

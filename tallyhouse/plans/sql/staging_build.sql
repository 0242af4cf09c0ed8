WITH rejected AS (
    SELECT 'stg_' || table_name AS model, row_count, count(DISTINCT row_id) AS rejected_rows
    FROM $table_profile LEFT JOIN $bad_cells USING (table_name) GROUP BY ALL
)
SELECT model, row_count AS source_rows, row_count - rejected_rows AS staged_rows, rejected_rows,
    count(*)::INTEGER AS test_count, (count(*) FILTER (failures > 0))::INTEGER AS failed_tests
FROM rejected JOIN $staging_test_suite USING (model)
GROUP BY model, row_count, rejected_rows

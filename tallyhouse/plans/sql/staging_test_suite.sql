WITH violations(model, test_kind, column_names) AS (
    SELECT model, 'not_null', column_name FROM $violations_not_null
    UNION ALL SELECT model, 'unique', column_name FROM $violations_unique
    UNION ALL SELECT model, 'relationships', column_name FROM $violations_relationships
    UNION ALL SELECT model, 'accepted_values', column_name FROM $violations_accepted_values
    UNION ALL
    SELECT model, test_kind, column_names FROM $violations_unique_grain
    JOIN $data_tests USING (model) WHERE test_kind = 'unique_grain'
    UNION ALL
    SELECT model, test_kind, column_names FROM $violations_non_negative
    JOIN $data_tests USING (model) WHERE test_kind = 'non_negative'
)
SELECT model, test_kind, column_names, count(violations.model) AS failures,
    IF(failures = 0, 'pass', 'fail') AS status
FROM $data_tests LEFT JOIN violations USING (model, test_kind, column_names)
GROUP BY model, test_kind, column_names

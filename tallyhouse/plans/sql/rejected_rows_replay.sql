WITH rewritten AS (
    SELECT *, IF(target_type = 'TIMESTAMP',
        regexp_replace($trimmed(value), '^([0-9]{2})/([0-9]{2})/([0-9]{4})', '\3-\2-\1'),
        replace(regexp_replace($trimmed(value), '^[$] *', ''), ',', '.')) AS text
    FROM $bad_cells
), judged AS (
    SELECT *, CASE WHEN text = '' THEN 'nulled'
        WHEN CASE target_type
            WHEN 'INTEGER' THEN $as_int(text) IS NULL
            WHEN 'DECIMAL(18,2)' THEN $as_decimal(text) IS NULL
            WHEN 'DOUBLE' THEN $as_double(text) IS NULL
            WHEN 'TIMESTAMP' THEN $as_timestamp(text) IS NULL
        END THEN 'unrepaired' ELSE 'repaired' END AS outcome
    FROM rewritten
)
SELECT 'stg_' || table_name AS model, column_name, record_id, _source_file, value AS raw_value,
    outcome, IF(outcome = 'repaired', text, NULL) AS repaired_value,
    bool_and(outcome <> 'unrepaired') OVER (PARTITION BY row_id) AS row_recovered,
    row_count - count(DISTINCT IF(outcome = 'unrepaired', row_id, NULL))
        OVER (PARTITION BY table_name) AS model_rows
FROM judged JOIN $table_profile USING (table_name)

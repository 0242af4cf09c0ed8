SELECT section, position::INTEGER AS position, subject, format('{:,}', amount) AS count_text,
    format('{:.2f}%', rate * 100) AS rate_text
FROM (
    SELECT 'inventory', row_number() OVER (ORDER BY table_name), table_name, row_count, NULL::DOUBLE
    FROM $table_profile
    UNION ALL
    SELECT status, row_number() OVER (PARTITION BY status ORDER BY position), check_name,
        affected_rows, affected_rate
    FROM $findings
    UNION ALL
    SELECT 'types', position, table_name || '.' || column_name, invalid_count, valid_rate
    FROM $type_risk_ranking
    UNION ALL
    SELECT 'missingness', position, table_name || '.' || column_name, null_count, missing_rate
    FROM $missingness_top_k
) AS lines(section, position, subject, amount, rate)

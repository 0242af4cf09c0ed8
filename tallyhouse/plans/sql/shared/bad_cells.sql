SELECT * FROM $cells
WHERE table_name NOT IN ('closed_deals', 'marketing_qualified_leads') AND value IS NOT NULL
    AND CASE target_type
        WHEN 'INTEGER' THEN $as_int(value) IS NULL
        WHEN 'DECIMAL(18,2)' THEN $as_decimal(value) IS NULL
        WHEN 'DOUBLE' THEN $as_double(value) IS NULL
        WHEN 'TIMESTAMP' THEN $as_timestamp(value) IS NULL
    END

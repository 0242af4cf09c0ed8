WITH counted AS (
    SELECT table_name, column_name, count(text) AS populated_count,
        count($as_boolean(text)) AS booleans,
        count(*) FILTER ($as_int(number) = exact) AS integers,
        count(*) FILTER ($as_decimal(number) = exact) AS decimals,
        count($as_double(number)) AS doubles,
        count(*) FILTER ($as_timestamp(text)::TIME = TIME '00:00:00') AS dates,
        count($as_timestamp(text)) AS timestamps
    FROM $raw_columns LEFT JOIN (
        SELECT table_name, column_name, nullif($trimmed(value), '') AS text,
            CASE WHEN NOT regexp_matches(text, '^0[0-9]') THEN text END AS number,
            try_cast(number AS DECIMAL(38, 20)) AS exact
        FROM $cells
    ) USING (table_name, column_name)
    GROUP BY table_name, column_name
), options AS (
    SELECT *, unnest(range(7)) AS preference,
        unnest(['BOOLEAN', 'INTEGER', 'DECIMAL(18,2)', 'DOUBLE', 'DATE', 'TIMESTAMP', 'VARCHAR'])
            AS suggested_type,
        unnest([booleans, integers, decimals, doubles, dates, timestamps, populated_count])
            AS fitting_count
    FROM counted
)
SELECT table_name, column_name, populated_count, suggested_type, fitting_count
FROM options
WHERE 20 * fitting_count >= 19 * populated_count
    AND (populated_count > 0 OR suggested_type = 'VARCHAR')
QUALIFY preference = min(preference) OVER (PARTITION BY table_name, column_name)

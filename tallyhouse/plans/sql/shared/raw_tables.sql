-- The raw tables. A key consists of the first `key_width` columns.
SELECT table_name, count(*)::INTEGER AS column_count,
    CASE WHEN table_name IN ('order_items', 'order_payments', 'order_reviews') THEN 2
        WHEN table_name <> 'geolocation' THEN 1 END AS key_width
FROM $raw_columns
GROUP BY table_name

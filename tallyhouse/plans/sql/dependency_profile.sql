WITH rules(table_name, determinant, dependent) AS (VALUES
    ('customers', 'customer_id', 'customer_unique_id'),
    ('customers', 'customer_zip_code_prefix', 'customer_state'),
    ('geolocation', 'geolocation_zip_code_prefix', 'geolocation_city'),
    ('geolocation', 'geolocation_zip_code_prefix', 'geolocation_state'),
    ('order_items', 'product_id', 'seller_id'),
    ('order_reviews', 'review_id', 'review_score'),
    ('orders', 'order_id', 'customer_id'),
    ('products', 'product_id', 'product_category_name')
), pairs AS (
    SELECT rules.*, cause.value AS given,
        effect.value <> mode(effect.value) OVER (
            PARTITION BY rules.table_name, determinant, dependent, cause.value
        ) AS dissents
    FROM rules
    JOIN $cells AS cause ON cause.table_name = rules.table_name AND cause.column_name = determinant
    JOIN $cells AS effect ON effect.row_id = cause.row_id AND effect.column_name = dependent
    WHERE $populated(cause.value) AND $populated(effect.value)
)
SELECT table_name, determinant, dependent, count(given) AS row_count,
    count(DISTINCT given) AS value_count,
    count(DISTINCT given) FILTER (dissents) AS ambiguous_values,
    count(*) FILTER (dissents) AS dissenting_rows
FROM rules LEFT JOIN pairs USING (table_name, determinant, dependent)
GROUP BY table_name, determinant, dependent

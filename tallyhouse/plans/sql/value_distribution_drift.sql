WITH counts AS (
    SELECT table_name, column_name,
        count(*) FILTER ($in_baseline(_loaded_at)) AS earlier,
        count(*) FILTER (NOT $in_baseline(_loaded_at)) AS later,
        earlier / nullif(sum(earlier) OVER (PARTITION BY table_name, column_name), 0)
            - later / nullif(sum(later) OVER (PARTITION BY table_name, column_name), 0) AS shift
    FROM (VALUES
        ('orders', 'order_status'), ('order_payments', 'payment_type'),
        ('order_payments', 'payment_installments'), ('order_reviews', 'review_score'),
        ('customers', 'customer_state'), ('products', 'product_category_name'),
        ('marketing_qualified_leads', 'origin')
    ) AS watched(table_name, column_name) LEFT JOIN $cells USING (table_name, column_name)
    GROUP BY table_name, column_name, value
)
SELECT table_name, column_name,
    sum(earlier)::BIGINT AS earlier_rows, sum(later)::BIGINT AS later_rows,
    count(*) FILTER (earlier = 0 AND later > 0) AS new_values,
    count(*) FILTER (earlier > 0 AND later = 0) AS lost_values,
    sum(abs(shift)) / 2 AS distance
FROM counts
GROUP BY ALL

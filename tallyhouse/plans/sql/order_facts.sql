SELECT order_id, order_status, $as_timestamp(order_purchase_timestamp) AS purchased_at,
    customer_unique_id, customer_state, coalesce(items, 0) AS item_count,
    coalesce(payments, 0) AS payment_count, coalesce(reviews, 0) AS review_count,
    price_total, freight_total, payment_total, mean_review_score
FROM $current_orders
LEFT JOIN $current_customers USING (customer_id)
LEFT JOIN (
    SELECT order_id, count(*) AS items, sum($as_decimal(price)) AS price_total,
        sum($as_decimal(freight_value)) AS freight_total
    FROM $current_order_items GROUP BY order_id
) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS payments, sum($as_decimal(payment_value)) AS payment_total
    FROM $current_order_payments GROUP BY order_id
) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS reviews,
        avg($as_int(review_score)) FILTER ($as_int(review_score) IN (1, 2, 3, 4, 5))
            AS mean_review_score
    FROM $current_order_reviews GROUP BY order_id
) USING (order_id)

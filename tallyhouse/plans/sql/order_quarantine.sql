WITH children(order_id, unknown, amount) AS (
    SELECT order_id,
        $populated(product_id) AND (product_id IN (SELECT product_id FROM raw_products)) IS NOT TRUE
        OR $populated(seller_id) AND (seller_id IN (SELECT seller_id FROM raw_sellers)) IS NOT TRUE,
        least($as_decimal(price), $as_decimal(freight_value))
    FROM raw_order_items
    UNION ALL SELECT order_id, false, $as_decimal(payment_value) FROM raw_order_payments
    UNION ALL SELECT order_id, false, NULL FROM raw_order_reviews
), judged AS (
    SELECT order_id,
        $populated(customer_id)
            AND (customer_id IN (SELECT customer_id FROM raw_customers)) IS NOT TRUE
            AS unknown_customer,
        coalesce($as_timestamp(order_approved_at) < $as_timestamp(order_purchase_timestamp)
            OR $as_timestamp(order_delivered_carrier_date) < $as_timestamp(order_approved_at)
            OR $as_timestamp(order_delivered_customer_date)
                < $as_timestamp(order_delivered_carrier_date), false) AS times_reversed
    FROM $current_orders
)
SELECT order_id, count(unknown) AS child_rows, unknown_customer, times_reversed,
    count(*) FILTER (unknown) > 0 AS unknown_item_reference,
    count(*) FILTER (amount < 0) > 0 AS negative_value,
    NOT (unknown_customer OR times_reversed OR unknown_item_reference OR negative_value) AS trusted
FROM judged LEFT JOIN children USING (order_id)
GROUP BY order_id, unknown_customer, times_reversed

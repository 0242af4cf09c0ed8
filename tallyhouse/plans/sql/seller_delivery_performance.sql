WITH deadlines AS (
    SELECT seller_id, order_id, min($as_timestamp(shipping_limit_date)) AS deadline
    FROM $current_order_items WHERE $populated(seller_id) GROUP BY ALL
), times AS (
    SELECT order_id, $as_timestamp(order_purchase_timestamp)::DATE AS purchased,
        $as_timestamp(order_delivered_carrier_date) AS handed_over,
        $as_timestamp(order_delivered_customer_date)::DATE AS delivered,
        $as_timestamp(order_estimated_delivery_date)::DATE AS promised
    FROM $current_orders
)
SELECT seller_id, count(*) AS order_count,
    count(handed_over > deadline) AS timed_handoffs,
    count(*) FILTER (handed_over > deadline) AS late_handoffs,
    count(delivered > promised) AS timed_deliveries,
    count(*) FILTER (delivered > promised) AS late_deliveries,
    median((delivered - purchased)::DOUBLE) FILTER (delivered >= purchased) AS median_delivery_days
FROM deadlines JOIN times USING (order_id)
GROUP BY seller_id

SELECT *,
    $as_timestamp(order_purchase_timestamp) AS purchased,
    $as_timestamp(order_approved_at) AS approved,
    $as_timestamp(order_delivered_carrier_date) AS handed_off,
    $as_timestamp(order_delivered_customer_date) AS delivered,
    $as_timestamp(order_estimated_delivery_date) AS estimated,
    list_count([purchased, approved, handed_off, delivered, estimated]) = list_count([
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date
    ]) AS all_parse
FROM raw_orders

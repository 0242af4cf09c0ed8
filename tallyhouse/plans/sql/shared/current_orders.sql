SELECT * FROM raw_orders
WHERE $populated(order_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY _loaded_at DESC, customer_id DESC, order_status DESC,
        order_purchase_timestamp DESC, order_approved_at DESC,
        order_delivered_carrier_date DESC, order_delivered_customer_date DESC,
        order_estimated_delivery_date DESC
)

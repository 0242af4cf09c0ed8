SELECT order_id, customer_id, order_status, purchased AS purchased_at, approved AS approved_at,
    handed_off AS delivered_to_carrier_at, delivered AS delivered_to_customer_at,
    estimated AS estimated_delivery_at, _loaded_at
FROM $order_times
WHERE all_parse AND $populated(order_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY _loaded_at DESC, customer_id DESC, order_status DESC, order_purchase_timestamp DESC,
        order_approved_at DESC, order_delivered_carrier_date DESC,
        order_delivered_customer_date DESC, order_estimated_delivery_date DESC
)

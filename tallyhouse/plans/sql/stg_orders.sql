SELECT order_id, customer_id, order_status, purchased AS purchased_at, approved AS approved_at,
    handed_off AS delivered_to_carrier_at, delivered AS delivered_to_customer_at,
    estimated AS estimated_delivery_at, _source_file, _loaded_at
FROM $order_times
WHERE all_parse

SELECT
    order_id,
    $as_int(raw.order_item_id) AS order_item_id,
    product_id,
    seller_id,
    $as_timestamp(raw.shipping_limit_date) AS shipping_limit_at,
    $as_decimal(raw.price) AS price,
    $as_decimal(raw.freight_value) AS freight_value,
    _source_file, _loaded_at
FROM raw_order_items AS raw
WHERE (raw.order_item_id IS NULL) = ($as_int(raw.order_item_id) IS NULL)
    AND (raw.shipping_limit_date IS NULL) = ($as_timestamp(raw.shipping_limit_date) IS NULL)
    AND (raw.price IS NULL) = ($as_decimal(raw.price) IS NULL)
    AND (raw.freight_value IS NULL) = ($as_decimal(raw.freight_value) IS NULL)

SELECT * FROM raw_order_items
WHERE $populated(order_id) AND $populated(order_item_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY _loaded_at DESC, product_id DESC, seller_id DESC, shipping_limit_date DESC,
        price DESC, freight_value DESC
)

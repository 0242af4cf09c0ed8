SELECT order_id,
    CASE WHEN payments IS NULL THEN 'items_only' WHEN items IS NULL THEN 'payments_only'
        WHEN item_value - paid BETWEEN -0.01 AND 0.01 THEN 'balanced'
        WHEN item_value <> paid THEN 'mismatch' ELSE 'unknown' END AS finding,
    item_value, paid AS payment_value, item_value - paid AS gap
FROM (
    SELECT order_id, count(*) AS items,
        sum($as_decimal(price)) + sum($as_decimal(freight_value)) AS item_value
    FROM raw_order_items GROUP BY order_id
) FULL JOIN (
    SELECT order_id, count(*) AS payments, sum($as_decimal(payment_value)) AS paid
    FROM raw_order_payments GROUP BY order_id
) USING (order_id)
WHERE order_id IS NOT NULL

SELECT order_id, count(*) AS overdue_rows, min(_loaded_at) AS first_item_loaded_at,
    first_order_loaded_at
FROM raw_order_items LEFT JOIN (
    SELECT order_id, min(_loaded_at) AS first_order_loaded_at FROM raw_orders GROUP BY order_id
) USING (order_id)
WHERE $populated(order_id) AND (first_order_loaded_at <= _loaded_at + INTERVAL 720 HOUR) IS NOT TRUE
GROUP BY order_id, first_order_loaded_at

SELECT * FROM (
    SELECT 'stg_order_items', order_id, order_item_id::VARCHAR FROM $stg_order_items
    UNION ALL
    SELECT 'stg_order_payments', order_id, payment_sequential::VARCHAR FROM $stg_order_payments
    UNION ALL
    SELECT 'stg_order_reviews', review_id, order_id::VARCHAR FROM $stg_order_reviews
) AS grains(model, key_1, key_2)
GROUP BY ALL HAVING count(*) > 1

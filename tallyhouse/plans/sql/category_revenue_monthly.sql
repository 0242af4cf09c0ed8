SELECT date_trunc('month', $as_timestamp(order_purchase_timestamp))::DATE AS purchase_month,
    CASE WHEN $populated(product_category_name_english) THEN product_category_name_english
        WHEN $populated(product_category_name) THEN product_category_name
        ELSE 'unknown' END AS category,
    count(*) AS item_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum($as_decimal(price)), 0) AS revenue
FROM $current_order_items
LEFT JOIN $current_orders USING (order_id)
LEFT JOIN $current_products USING (product_id)
LEFT JOIN $current_product_category_name_translation USING (product_category_name)
GROUP BY purchase_month, category

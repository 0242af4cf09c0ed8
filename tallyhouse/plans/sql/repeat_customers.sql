SELECT customer_unique_id, count(*) AS order_count,
    count(DISTINCT customer_zip_code_prefix) FILTER ($populated(customer_zip_code_prefix))
        AS zip_count,
    min($as_timestamp(order_purchase_timestamp)) AS first_purchased_at,
    max($as_timestamp(order_purchase_timestamp)) AS last_purchased_at
FROM $current_orders JOIN $current_customers USING (customer_id)
WHERE $populated(customer_unique_id)
GROUP BY customer_unique_id HAVING order_count > 1

WITH compared(check_name, reversed) AS (
    SELECT 'order_items_limit_not_before_purchase',
        $as_timestamp(shipping_limit_date) < $as_timestamp(order_purchase_timestamp)
    FROM raw_order_items JOIN $current_orders USING (order_id)
    UNION ALL
    SELECT 'order_reviews_answer_not_before_purchase',
        $as_timestamp(review_answer_timestamp) < $as_timestamp(order_purchase_timestamp)
    FROM raw_order_reviews JOIN $current_orders USING (order_id)
    UNION ALL
    SELECT 'closed_deals_won_not_before_contact',
        $as_timestamp(won_date) < $as_timestamp(first_contact_date)::DATE
    FROM raw_closed_deals JOIN $current_marketing_qualified_leads USING (mql_id)
)
SELECT check_name, 'consistency' AS category, IF(bool_or(reversed), 'failed', 'passed') AS status,
    count(*) FILTER (reversed) AS affected_rows, count(reversed) AS total_rows,
    affected_rows / greatest(total_rows, 1) AS affected_rate
FROM (VALUES
    ('order_items_limit_not_before_purchase'),
    ('order_reviews_answer_not_before_purchase'),
    ('closed_deals_won_not_before_contact')
) AS rules(check_name) LEFT JOIN compared USING (check_name)
GROUP BY check_name

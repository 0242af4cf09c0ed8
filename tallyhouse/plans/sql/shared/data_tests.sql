SELECT model, test_kind, unnest(tested) AS column_names FROM (VALUES
    ('stg_customers', 'not_null', ['customer_id']),
    ('stg_orders', 'not_null', ['order_id', 'customer_id', 'order_status']),
    ('stg_order_items', 'not_null', ['order_id', 'order_item_id', 'product_id', 'seller_id']),
    ('stg_order_payments', 'not_null', ['order_id', 'payment_sequential', 'payment_type',
        'payment_installments', 'payment_value']),
    ('stg_order_reviews', 'not_null', ['review_id', 'order_id', 'review_score',
        'review_request_date', 'review_answered_at']),
    ('stg_products', 'not_null', ['product_id']),
    ('stg_sellers', 'not_null', ['seller_id']),
    ('stg_product_category_name_translation', 'not_null', ['product_category_name',
        'product_category_name_english']),
    ('stg_geolocation', 'not_null', ['geolocation_zip_code_prefix', 'geolocation_lat',
        'geolocation_lng']),
    ('stg_customers', 'unique', ['customer_id']),
    ('stg_orders', 'unique', ['order_id']),
    ('stg_products', 'unique', ['product_id']),
    ('stg_sellers', 'unique', ['seller_id']),
    ('stg_product_category_name_translation', 'unique', ['product_category_name']),
    ('stg_order_items', 'unique_grain', ['order_id,order_item_id']),
    ('stg_order_payments', 'unique_grain', ['order_id,payment_sequential']),
    ('stg_order_reviews', 'unique_grain', ['review_id,order_id']),
    ('stg_orders', 'relationships', ['customer_id']),
    ('stg_order_items', 'relationships', ['order_id', 'product_id', 'seller_id']),
    ('stg_order_payments', 'relationships', ['order_id']),
    ('stg_order_reviews', 'relationships', ['order_id']),
    ('stg_orders', 'accepted_values', ['order_status']),
    ('stg_order_payments', 'accepted_values', ['payment_type']),
    ('stg_order_reviews', 'accepted_values', ['review_score']),
    ('stg_order_items', 'non_negative', ['price,freight_value']),
    ('stg_order_payments', 'non_negative', ['payment_installments,payment_value'])
) AS tests(model, test_kind, tested)

-- The source columns, with the type that each is meant to have.
SELECT table_name, column_name, place,
    CASE
        WHEN column_name IN (
            'order_item_id', 'payment_sequential', 'payment_installments', 'review_score',
            'declared_product_catalog_size', 'product_name_lenght',
            'product_description_lenght', 'product_photos_qty'
        ) THEN 'INTEGER'
        WHEN column_name IN (
            'shipping_limit_date', 'review_creation_date', 'review_answer_timestamp',
            'won_date', 'order_purchase_timestamp', 'order_approved_at',
            'order_delivered_carrier_date', 'order_delivered_customer_date',
            'order_estimated_delivery_date'
        ) THEN 'TIMESTAMP'
        WHEN column_name IN (
            'price', 'freight_value', 'payment_value', 'declared_monthly_revenue'
        ) THEN 'DECIMAL(18,2)'
        WHEN column_name IN (
            'geolocation_lat', 'geolocation_lng', 'product_weight_g', 'product_length_cm',
            'product_height_cm', 'product_width_cm'
        ) THEN 'DOUBLE'
        WHEN column_name IN (
            'first_contact_date'
        ) THEN 'DATE'
        WHEN column_name IN (
            'has_company', 'has_gtin'
        ) THEN 'BOOLEAN'
    END AS target_type
FROM (
    SELECT table_name[5:] AS table_name, column_name, ordinal_position AS place
    FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_') AND NOT starts_with(column_name, '_')
)

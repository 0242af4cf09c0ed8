-- Every raw row, with its source columns as a list of cells.
SELECT * FROM (
    SELECT 'customers', _source_file, _loaded_at, [*COLUMNS('^[^_]')]
    FROM raw_customers
    UNION ALL
    SELECT 'orders', _source_file, _loaded_at, [*COLUMNS('^[^_]')]
    FROM raw_orders
    UNION ALL
    SELECT 'order_items', _source_file, _loaded_at, [*COLUMNS('^[^_]')]
    FROM raw_order_items
    UNION ALL
    SELECT 'order_payments', _source_file, _loaded_at, [*COLUMNS('^[^_]')]
    FROM raw_order_payments
    UNION ALL
    SELECT 'order_reviews', _source_file, _loaded_at, [*COLUMNS('^[^_]')]
    FROM raw_order_reviews
    UNION ALL
    SELECT 'products', _source_file, _loaded_at, [*COLUMNS('^[^_]')]
    FROM raw_products
    UNION ALL
    SELECT 'sellers', _source_file, _loaded_at, [*COLUMNS('^[^_]')]
    FROM raw_sellers
    UNION ALL
    SELECT 'product_category_name_translation', _source_file, _loaded_at, [*COLUMNS('^[^_]')]
    FROM raw_product_category_name_translation
    UNION ALL
    SELECT 'geolocation', _source_file, _loaded_at, [*COLUMNS('^[^_]')]
    FROM raw_geolocation
    UNION ALL
    SELECT 'marketing_qualified_leads', _source_file, _loaded_at, [*COLUMNS('^[^_]')]
    FROM raw_marketing_qualified_leads
    UNION ALL
    SELECT 'closed_deals', _source_file, _loaded_at, [*COLUMNS('^[^_]')]
    FROM raw_closed_deals
) AS raw(table_name, _source_file, _loaded_at, cells)

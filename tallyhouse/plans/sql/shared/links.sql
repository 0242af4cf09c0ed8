SELECT * FROM (VALUES
    ('orders', 'customer_id', 'customers', true),
    ('order_items', 'order_id', 'orders', true),
    ('order_payments', 'order_id', 'orders', true),
    ('order_reviews', 'order_id', 'orders', true),
    ('order_items', 'product_id', 'products', true),
    ('order_items', 'seller_id', 'sellers', true),
    ('closed_deals', 'mql_id', 'marketing_qualified_leads', true),
    ('closed_deals', 'seller_id', 'sellers', false),
    ('products', 'product_category_name', 'product_category_name_translation', false)
) AS links(child_table, column_name, parent_table, enforced)

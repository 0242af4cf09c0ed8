-- Every cell of the staged models, as text.
SELECT 'stg_customers' AS model, *
FROM (SELECT customer_id AS record_id, COLUMNS(*)::VARCHAR
    FROM $stg_customers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, _source_file))))
UNION ALL
SELECT 'stg_orders' AS model, *
FROM (SELECT order_id AS record_id, COLUMNS(*)::VARCHAR
    FROM $stg_orders)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, _source_file))))
UNION ALL
SELECT 'stg_order_items' AS model, *
FROM (SELECT order_id AS record_id, COLUMNS(*)::VARCHAR
    FROM $stg_order_items)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, _source_file))))
UNION ALL
SELECT 'stg_order_payments' AS model, *
FROM (SELECT order_id AS record_id, COLUMNS(*)::VARCHAR
    FROM $stg_order_payments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, _source_file))))
UNION ALL
SELECT 'stg_order_reviews' AS model, *
FROM (SELECT review_id AS record_id, COLUMNS(*)::VARCHAR
    FROM $stg_order_reviews)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, _source_file))))
UNION ALL
SELECT 'stg_products' AS model, *
FROM (SELECT product_id AS record_id, COLUMNS(*)::VARCHAR
    FROM $stg_products)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, _source_file))))
UNION ALL
SELECT 'stg_sellers' AS model, *
FROM (SELECT seller_id AS record_id, COLUMNS(*)::VARCHAR
    FROM $stg_sellers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, _source_file))))
UNION ALL
SELECT 'stg_product_category_name_translation' AS model, *
FROM (SELECT product_category_name AS record_id, COLUMNS(*)::VARCHAR
    FROM $stg_product_category_name_translation)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, _source_file))))
UNION ALL
SELECT 'stg_geolocation' AS model, *
FROM (SELECT geolocation_zip_code_prefix AS record_id, COLUMNS(*)::VARCHAR
    FROM $stg_geolocation)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, _source_file))))

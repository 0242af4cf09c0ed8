SELECT * FROM raw_product_category_name_translation

SELECT * FROM raw_product_category_name_translation
WHERE $populated(product_category_name)
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_category_name
    ORDER BY _loaded_at DESC, product_category_name_english DESC
)

SELECT * FROM raw_products
WHERE $populated(product_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id
    ORDER BY _loaded_at DESC, product_category_name DESC, product_name_lenght DESC,
        product_description_lenght DESC, product_photos_qty DESC, product_weight_g DESC,
        product_length_cm DESC, product_height_cm DESC, product_width_cm DESC
)

SELECT
    product_id,
    product_category_name,
    $as_int(raw.product_name_lenght) AS product_name_length,
    $as_int(raw.product_description_lenght) AS product_description_length,
    $as_int(raw.product_photos_qty) AS product_photo_count,
    $as_double(raw.product_weight_g) AS product_weight_g,
    $as_double(raw.product_length_cm) AS product_length_cm,
    $as_double(raw.product_height_cm) AS product_height_cm,
    $as_double(raw.product_width_cm) AS product_width_cm,
    _source_file, _loaded_at
FROM raw_products AS raw
WHERE (raw.product_name_lenght IS NULL) = ($as_int(raw.product_name_lenght) IS NULL)
    AND (raw.product_description_lenght IS NULL) = ($as_int(raw.product_description_lenght) IS NULL)
    AND (raw.product_photos_qty IS NULL) = ($as_int(raw.product_photos_qty) IS NULL)
    AND (raw.product_weight_g IS NULL) = ($as_double(raw.product_weight_g) IS NULL)
    AND (raw.product_length_cm IS NULL) = ($as_double(raw.product_length_cm) IS NULL)
    AND (raw.product_height_cm IS NULL) = ($as_double(raw.product_height_cm) IS NULL)
    AND (raw.product_width_cm IS NULL) = ($as_double(raw.product_width_cm) IS NULL)

SELECT * FROM raw_sellers
WHERE $populated(seller_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY seller_id
    ORDER BY _loaded_at DESC, seller_zip_code_prefix DESC, seller_city DESC, seller_state DESC
)

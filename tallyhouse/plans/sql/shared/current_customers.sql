SELECT * FROM raw_customers
WHERE $populated(customer_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY _loaded_at DESC, customer_unique_id DESC, customer_zip_code_prefix DESC,
        customer_city DESC, customer_state DESC
)

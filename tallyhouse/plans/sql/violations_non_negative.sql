SELECT * EXCLUDE (_source_file, _loaded_at), _source_file, _loaded_at
FROM (
    SELECT 'stg_order_items' AS model, * FROM $stg_order_items
    UNION ALL BY NAME
    SELECT 'stg_order_payments' AS model, * FROM $stg_order_payments
)
WHERE least(price, freight_value, payment_installments, payment_value) < 0

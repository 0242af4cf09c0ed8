SELECT * FROM raw_order_payments
WHERE $populated(order_id) AND $populated(payment_sequential)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, payment_sequential
    ORDER BY _loaded_at DESC, payment_type DESC, payment_installments DESC, payment_value DESC
)

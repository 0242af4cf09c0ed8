SELECT
    order_id,
    $as_int(raw.payment_sequential) AS payment_sequential,
    payment_type,
    $as_int(raw.payment_installments) AS payment_installments,
    $as_decimal(raw.payment_value) AS payment_value,
    _source_file, _loaded_at
FROM raw_order_payments AS raw
WHERE (raw.payment_sequential IS NULL) = ($as_int(raw.payment_sequential) IS NULL)
    AND (raw.payment_installments IS NULL) = ($as_int(raw.payment_installments) IS NULL)
    AND (raw.payment_value IS NULL) = ($as_decimal(raw.payment_value) IS NULL)

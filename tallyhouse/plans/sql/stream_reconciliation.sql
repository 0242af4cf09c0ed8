SELECT order_id, item_value, payment_value,
    IF(ends_with(finding, '_only'), 'waiting', finding) AS status
FROM $balances

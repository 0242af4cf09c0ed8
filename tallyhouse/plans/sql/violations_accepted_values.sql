SELECT model, column_name, value, count(*) AS occurrences
FROM $tested_cells
WHERE test_kind = 'accepted_values' AND NOT list_contains(CASE column_name
    WHEN 'order_status' THEN ['approved', 'canceled', 'created', 'delivered', 'invoiced',
        'processing', 'shipped', 'unavailable']
    WHEN 'payment_type' THEN ['boleto', 'credit_card', 'debit_card', 'not_defined', 'voucher']
    ELSE ['1', '2', '3', '4', '5'] END, value)
GROUP BY ALL

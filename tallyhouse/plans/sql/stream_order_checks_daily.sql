SELECT purchased::DATE AS purchase_date, count(*) AS row_count,
    count(*) FILTER (NOT $populated(order_id) OR NOT $populated(customer_id)) AS missing_key_rows,
    count(*) FILTER (approved < purchased) AS early_approval_rows,
    count(*) FILTER (handed_off < approved) AS early_handoff_rows,
    count(*) FILTER (delivered < handed_off) AS early_delivery_rows
FROM $order_times
GROUP BY purchase_date

WITH names AS (
    SELECT table_name AS source_name, list(column_name ORDER BY place) AS wanted
    FROM $raw_columns WHERE table_name = 'orders' GROUP BY table_name
), changes AS (
    SELECT record['order_id'] AS id, list_transform(wanted, lambda name: record[name]) AS sent
    FROM $landed_records JOIN names USING (source_name)
    WHERE list_has_all(header, wanted) AND $populated(id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY delivered_at DESC, file_path DESC, sent[2] DESC, sent[3] DESC, sent[4] DESC,
            sent[5] DESC, sent[6] DESC, sent[7] DESC, sent[8] DESC
    )
), merged AS (
    SELECT coalesce(sent, held) AS cells,
        CASE WHEN held IS NULL THEN 'inserted' WHEN sent IS NULL THEN 'kept'
            WHEN sent IS DISTINCT FROM held THEN 'updated' ELSE 'unchanged' END AS action
    FROM (SELECT order_id AS id, [*COLUMNS('^[^_]')] AS held FROM $current_orders)
    FULL JOIN changes USING (id)
)
SELECT
    cells[1] AS order_id,
    cells[2] AS customer_id,
    cells[3] AS order_status,
    cells[4] AS order_purchase_timestamp,
    cells[5] AS order_approved_at,
    cells[6] AS order_delivered_carrier_date,
    cells[7] AS order_delivered_customer_date,
    cells[8] AS order_estimated_delivery_date,
    action
FROM merged

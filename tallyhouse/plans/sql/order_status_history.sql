WITH loads AS (
    SELECT DISTINCT ON (order_id, _loaded_at) order_id, _loaded_at, order_status
    FROM raw_orders WHERE $populated(order_id)
    ORDER BY customer_id DESC, order_status DESC
), starts AS (
    SELECT * FROM loads
    WINDOW by_load AS (PARTITION BY order_id ORDER BY _loaded_at)
    QUALIFY row_number() OVER by_load = 1
        OR order_status IS DISTINCT FROM lag(order_status) OVER by_load
)
SELECT order_id, (row_number() OVER in_turn)::INTEGER AS version, order_status,
    _loaded_at AS valid_from, lead(_loaded_at) OVER in_turn AS valid_to
FROM starts
WINDOW in_turn AS (PARTITION BY order_id ORDER BY _loaded_at)

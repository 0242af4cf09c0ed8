SELECT DISTINCT * EXCLUDE (_source_file, _loaded_at) FROM raw_order_payments

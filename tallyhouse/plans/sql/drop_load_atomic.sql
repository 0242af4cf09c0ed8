WITH drops AS (
    SELECT drop_id, list(source_name) AS present, any_value(needed) AS sources,
        count(*) FILTER (list_contains(needed, source_name) AND status <> 'ok') AS bad_files,
        sum(len(records)) FILTER (list_contains(needed, source_name)) AS record_count
    FROM (
        SELECT *, ['order_items', 'order_payments', 'order_reviews', 'orders'] AS needed
        FROM $parsed_files
    )
    GROUP BY drop_id
)
SELECT drop_id,
    CASE WHEN len(absent) > 0 THEN 'incomplete' WHEN bad_files > 0 THEN 'rejected' ELSE 'loaded' END
        AS status,
    nullif(array_to_string(absent, ','), '') AS missing_sources, bad_files,
    IF(status = 'loaded', record_count, 0)::BIGINT AS loaded_rows
FROM (
    SELECT *, list_filter(sources, lambda name: NOT list_contains(present, name)) AS absent
    FROM drops
)

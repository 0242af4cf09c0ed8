WITH loads AS (
    SELECT table_name, $utc_date(_loaded_at) AS load_date, count(*) AS loaded
    FROM $raw_rows
    WHERE table_name IN ('customers', 'orders', 'order_items', 'order_payments', 'order_reviews')
    GROUP BY ALL
), calendar AS (
    SELECT table_name,
        unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM loads GROUP BY table_name
)
SELECT table_name, load_date, coalesce(loaded, 0) AS row_count,
    IF(count(*) OVER four_weeks = 28, median(row_count) OVER four_weeks, NULL) AS baseline,
    CASE WHEN coalesce(baseline, 0) = 0 THEN 'unknown' WHEN row_count = 0 THEN 'missing'
        WHEN 2 * row_count < baseline THEN 'low' WHEN row_count > 2 * baseline THEN 'high'
        ELSE 'normal' END AS verdict
FROM calendar LEFT JOIN loads USING (table_name, load_date)
WINDOW four_weeks AS (
    PARTITION BY table_name ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
)

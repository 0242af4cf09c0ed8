WITH dated AS (
    SELECT *, $utc_month(_loaded_at) AS month FROM $cells
    WHERE table_name IN ('orders', 'order_items', 'geolocation')
)
SELECT table_name, column_name, load_month, count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(value) FILTER (NOT $populated(value)) AS empty_count,
    min(value) AS minimum_value, max(value) AS maximum_value, max(length(value)) AS maximum_length
FROM (SELECT DISTINCT table_name, month AS load_month FROM dated) JOIN dated USING (table_name)
WHERE month <= load_month
GROUP BY table_name, column_name, load_month

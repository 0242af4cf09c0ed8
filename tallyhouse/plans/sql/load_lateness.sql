WITH timed(table_name, _loaded_at, happened) AS (
    SELECT 'orders', _loaded_at, greatest(purchased, approved, handed_off, delivered)
    FROM $order_times
    UNION ALL
    SELECT 'order_reviews', _loaded_at, $as_timestamp(review_answer_timestamp)
    FROM raw_order_reviews
    UNION ALL
    SELECT 'marketing_qualified_leads', _loaded_at, $as_timestamp(first_contact_date)
    FROM raw_marketing_qualified_leads
    UNION ALL
    SELECT 'closed_deals', _loaded_at, $as_timestamp(won_date) FROM raw_closed_deals
), months AS (
    SELECT table_name, $utc_month(_loaded_at) AS load_month, count(*) AS row_count,
        count(lag) AS dated_rows, count(*) FILTER (lag > 2) AS late_rows,
        list(lag ORDER BY lag) AS lags
    FROM (SELECT *, ($utc_date(_loaded_at) - happened::DATE)::INTEGER AS lag FROM timed)
    GROUP BY ALL
)
SELECT * EXCLUDE (lags), lags[(dated_rows + 1) // 2] AS median_lag,
    lags[(99 * dated_rows + 99) // 100] AS p99_lag, lags[dated_rows] AS max_lag
FROM months

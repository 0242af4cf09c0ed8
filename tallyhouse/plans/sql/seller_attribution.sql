WITH funnel AS (
    SELECT IF($populated(origin), lower($trimmed(origin)), 'unknown') AS channel, seller_id,
        deal.mql_id AS deal_id,
        $populated(seller_id) AND 1 = row_number() OVER (
            PARTITION BY seller_id ORDER BY $as_timestamp(won_date) NULLS LAST, mql_id
        ) AS credited
    FROM $current_marketing_qualified_leads LEFT JOIN $current_closed_deals AS deal USING (mql_id)
), sales AS (
    SELECT seller_id, coalesce(sum($as_decimal(price)), 0) AS sold
    FROM $current_order_items GROUP BY seller_id
)
SELECT channel, count(*) AS lead_count, count(deal_id) AS deal_count,
    count(*) FILTER (credited) AS credited_sellers, count(sold) FILTER (credited) AS active_sellers,
    coalesce(sum(sold) FILTER (credited), 0) AS revenue
FROM funnel LEFT JOIN sales USING (seller_id)
GROUP BY channel

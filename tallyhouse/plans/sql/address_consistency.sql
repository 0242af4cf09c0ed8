WITH seen AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix,
        $folded(geolocation_city) AS city, $folded(geolocation_state) AS state,
        count(city) OVER (PARTITION BY zip_code_prefix, city) AS city_count,
        count(state) OVER (PARTITION BY zip_code_prefix, state) AS state_count
    FROM raw_geolocation WHERE $populated(geolocation_zip_code_prefix)
), usual AS (
    SELECT zip_code_prefix, first(city ORDER BY city_count DESC, city) AS usual_city,
        first(state ORDER BY state_count DESC, state) AS usual_state
    FROM seen GROUP BY zip_code_prefix
), addresses(table_name, record_id, zip_code_prefix, city, state) AS (
    SELECT 'customers', customer_id, customer_zip_code_prefix, customer_city, customer_state
    FROM $current_customers
    UNION ALL
    SELECT 'sellers', seller_id, seller_zip_code_prefix, seller_city, seller_state
    FROM $current_sellers
)
SELECT table_name, record_id, zip_code_prefix,
    CASE WHEN NOT $populated(zip_code_prefix) THEN 'no_zip'
        WHEN usual.zip_code_prefix IS NULL THEN 'unknown_zip'
        WHEN $folded(state) <> usual_state THEN 'state_mismatch'
        WHEN $folded(city) <> usual_city THEN 'city_mismatch' END AS finding,
    usual_city, usual_state
FROM addresses LEFT JOIN usual USING (zip_code_prefix)
WHERE finding IS NOT NULL

WITH seen AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_state AS state
    FROM raw_geolocation WHERE $populated(geolocation_zip_code_prefix)
), states AS (
    SELECT zip_code_prefix, state FROM seen WHERE $populated(state)
    GROUP BY zip_code_prefix, state
    QUALIFY 1 = row_number() OVER (PARTITION BY zip_code_prefix ORDER BY count(*) DESC, state)
), centres AS (
    SELECT zip_code_prefix, count(*) AS points, median(lat) AS lat, median(lng) AS lng
    FROM $zip_points GROUP BY zip_code_prefix
)
SELECT zip_code_prefix, observation_count, coalesce(points, 0) AS point_count, lat, lng, state
FROM (SELECT zip_code_prefix, count(*) AS observation_count FROM seen GROUP BY zip_code_prefix)
LEFT JOIN centres USING (zip_code_prefix) LEFT JOIN states USING (zip_code_prefix)

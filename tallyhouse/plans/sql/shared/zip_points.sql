SELECT DISTINCT geolocation_zip_code_prefix AS zip_code_prefix,
    $as_double(geolocation_lat) AS lat, $as_double(geolocation_lng) AS lng
FROM raw_geolocation
WHERE $populated(zip_code_prefix) AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180

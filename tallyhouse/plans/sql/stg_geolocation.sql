SELECT
    geolocation_zip_code_prefix,
    $as_double(raw.geolocation_lat) AS geolocation_lat,
    $as_double(raw.geolocation_lng) AS geolocation_lng,
    geolocation_city,
    geolocation_state,
    _source_file, _loaded_at
FROM raw_geolocation AS raw
WHERE (raw.geolocation_lat IS NULL) = ($as_double(raw.geolocation_lat) IS NULL)
    AND (raw.geolocation_lng IS NULL) = ($as_double(raw.geolocation_lng) IS NULL)

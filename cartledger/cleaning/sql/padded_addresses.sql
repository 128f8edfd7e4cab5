SELECT * REPLACE (
    lpad(geolocation_zip_code_prefix, greatest(5, length(geolocation_zip_code_prefix))::INT, '0')
        AS geolocation_zip_code_prefix,
    nullif(geolocation_lat, 'NaN') AS geolocation_lat,
    nullif(geolocation_lng, 'NaN') AS geolocation_lng)
FROM raw_geolocation

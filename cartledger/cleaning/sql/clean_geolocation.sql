SELECT geolocation_zip_code_prefix,
       avg(geolocation_lat) AS geolocation_lat,
       avg(geolocation_lng) AS geolocation_lng,
       arg_min(geolocation_city, first_row) AS geolocation_city,
       arg_min(geolocation_state, first_row) AS geolocation_state
FROM (SELECT * EXCLUDE (source_row), min(source_row) AS first_row
      FROM padded_addresses GROUP BY ALL)
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY ALL

WITH places AS (
    SELECT geolocation_zip_code_prefix AS prefix,
           radians(geolocation_lat) AS lat, radians(geolocation_lng) AS lng
    FROM clean_geolocation),
shipped AS (
    SELECT freight_value,
           2 * 6371 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2
                                + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2)) AS km
    FROM clean_order_items
    JOIN raw_orders USING (order_id)
    JOIN clean_customers USING (customer_id)
    JOIN clean_sellers USING (seller_id)
    LEFT JOIN places AS a ON a.prefix = seller_zip_code_prefix
    LEFT JOIN places AS b ON b.prefix = customer_zip_code_prefix
    WHERE freight_value IS NOT NULL)
SELECT (floor(km / 100) * 100)::INT AS band_from_km, count(*) AS line_count, avg(km) AS average_km,
       ratio(sum(freight_value), line_count) AS average_freight
FROM shipped
GROUP BY 1

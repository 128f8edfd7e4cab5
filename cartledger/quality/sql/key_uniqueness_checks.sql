SELECT table_name, sum(holders)::BIGINT AS row_count, count(*) AS distinct_keys,
       sum(if(list_count(key) < len(key), holders, 0))::BIGINT AS null_key_rows,
       count(*) FILTER (holders > 1) AS repeated_keys, max(holders) AS max_rows_per_key,
       repeated_keys = 0 AS passed
FROM (SELECT *, count(*) AS holders
      FROM (SELECT 'raw_customers', [customer_id] FROM raw_customers
            UNION ALL SELECT 'raw_geolocation', [geolocation_zip_code_prefix] FROM padded_addresses
            UNION ALL
            SELECT 'raw_order_items', [order_id, order_item_id::VARCHAR] FROM raw_order_items
            UNION ALL
            SELECT 'raw_order_payment', [order_id, payment_sequential::VARCHAR]
            FROM raw_order_payment
            UNION ALL SELECT 'raw_order_reviews', [review_id, order_id] FROM raw_order_reviews
            UNION ALL SELECT 'raw_orders', [order_id] FROM raw_orders
            UNION ALL SELECT 'raw_products', [product_id] FROM raw_products
            UNION ALL
            SELECT 'raw_category_name_translation', [product_category_name]
            FROM raw_category_name_translation
            UNION ALL SELECT 'raw_sellers', [seller_id] FROM raw_sellers) AS held(table_name, key)
      GROUP BY ALL)
GROUP BY table_name

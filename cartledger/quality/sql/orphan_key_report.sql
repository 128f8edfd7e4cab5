WITH held(table_name, kind, key) AS (
    SELECT 'raw_order_items', unnest(['order', 'product', 'seller']),
           unnest([order_id, product_id, seller_id]) FROM raw_order_items
    UNION ALL SELECT 'raw_order_payment', 'order', order_id FROM raw_order_payment
    UNION ALL SELECT 'raw_order_reviews', 'order', order_id FROM raw_order_reviews
    UNION ALL
    SELECT 'raw_orders', unnest(['order', 'customer']), unnest([order_id, customer_id])
    FROM raw_orders
    UNION ALL
    SELECT 'raw_customers', unnest(['customer', 'zip']),
           unnest([customer_id, customer_zip_code_prefix]) FROM clean_customers
    UNION ALL
    SELECT 'raw_sellers', unnest(['seller', 'zip']), unnest([seller_id, seller_zip_code_prefix])
    FROM clean_sellers
    UNION ALL SELECT 'raw_products', 'product', product_id FROM raw_products
    UNION ALL SELECT 'raw_geolocation', 'zip', geolocation_zip_code_prefix FROM padded_addresses),
links(from_table, to_table, kind) AS (
    VALUES ('raw_order_items', 'raw_orders', 'order'),
           ('raw_order_items', 'raw_products', 'product'),
           ('raw_order_items', 'raw_sellers', 'seller'),
           ('raw_order_payment', 'raw_orders', 'order'),
           ('raw_order_reviews', 'raw_orders', 'order'),
           ('raw_orders', 'raw_customers', 'customer'),
           ('raw_orders', 'raw_order_items', 'order'),
           ('raw_orders', 'raw_order_payment', 'order'),
           ('raw_customers', 'raw_geolocation', 'zip'),
           ('raw_sellers', 'raw_geolocation', 'zip'))
SELECT from_table, to_table, count(*) AS row_count, count(*) - count(origin.key) AS null_key_rows,
       count(origin.key) FILTER (target.key IS NULL) AS orphan_rows,
       count(DISTINCT origin.key) FILTER (target.key IS NULL) AS orphan_keys
FROM links
JOIN held AS origin ON origin.table_name = from_table AND origin.kind = links.kind
LEFT JOIN (SELECT DISTINCT * FROM held) AS target
    ON target.table_name = to_table AND target.kind = links.kind AND target.key = origin.key
GROUP BY ALL

WITH records(table_name, record, types) AS (
    SELECT 'raw_customers', to_json(t), typeof(t) FROM raw_customers AS t
    UNION ALL
    SELECT 'raw_geolocation', to_json(t), typeof(t)
    FROM (SELECT * EXCLUDE (source_row) FROM raw_geolocation) AS t
    UNION ALL SELECT 'raw_order_items', to_json(t), typeof(t) FROM raw_order_items AS t
    UNION ALL SELECT 'raw_order_payment', to_json(t), typeof(t) FROM raw_order_payment AS t
    UNION ALL SELECT 'raw_order_reviews', to_json(t), typeof(t) FROM raw_order_reviews AS t
    UNION ALL SELECT 'raw_orders', to_json(t), typeof(t) FROM raw_orders AS t
    UNION ALL SELECT 'raw_products', to_json(t), typeof(t) FROM raw_products AS t
    UNION ALL
    SELECT 'raw_category_name_translation', to_json(t), typeof(t)
    FROM raw_category_name_translation AS t
    UNION ALL SELECT 'raw_sellers', to_json(t), typeof(t) FROM raw_sellers AS t),
cells AS (
    SELECT table_name, replace(record, '":NaN', '":null') AS record,
           unnest(json_keys(record)) AS column_name,
           generate_subscripts(json_keys(record), 1)::INT AS column_position,
           unnest(regexp_extract_all(types, 'VARCHAR|BIGINT|DOUBLE')) AS type
    FROM records)
SELECT table_name, column_name, column_position,
       replace(lower(type), 'varchar', 'string') AS data_type, count(*) AS row_count,
       count(*) - count(record ->> column_name) AS null_count,
       count(record ->> column_name) AS non_null_count,
       count(*) - count(DISTINCT record) AS duplicate_rows
FROM cells
GROUP BY ALL

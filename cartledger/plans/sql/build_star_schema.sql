SELECT 'dim_date' AS table_name, (SELECT count(*) FROM dim_date) AS row_count,
       (SELECT count(DISTINCT date_key) FROM dim_date) AS distinct_keys,
       count(*) AS linked_fact_rows, sum(total_item_value)::DECIMAL(20, 2) AS linked_value
FROM fact_order_items SEMI JOIN dim_date ON order_date_key = date_key
UNION ALL
SELECT 'dim_customer', (SELECT count(*) FROM dim_customer),
       (SELECT count(DISTINCT customer_id) FROM dim_customer),
       count(*), sum(total_item_value)::DECIMAL(20, 2)
FROM fact_order_items SEMI JOIN dim_customer USING (customer_id)
UNION ALL
SELECT 'dim_product', (SELECT count(*) FROM dim_product),
       (SELECT count(DISTINCT product_id) FROM dim_product),
       count(*), sum(total_item_value)::DECIMAL(20, 2)
FROM fact_order_items SEMI JOIN dim_product USING (product_id)
UNION ALL
SELECT 'fact_order_items', count(*),
       count(DISTINCT (order_id, order_item_id)) FILTER (order_item_id IS NOT NULL),
       count(*), sum(total_item_value)::DECIMAL(20, 2)
FROM fact_order_items

SELECT join_name, count(*) AS rows_before, sum(greatest(partners, kept))::BIGINT AS rows_after,
       count(*) FILTER (partners = 0) AS unmatched_rows,
       count(*) FILTER (partners > 1) AS multiplied_rows, multiplied_rows = 0 AS passed
FROM (SELECT 'items_orders', 0, (SELECT count(*) FROM raw_orders WHERE order_id = item.order_id)
      FROM raw_order_items AS item
      UNION ALL
      SELECT 'items_first_payment', 1,
             (SELECT count(*) FROM raw_order_payment
              WHERE order_id = item.order_id AND payment_sequential = 1)
      FROM raw_order_items AS item
      UNION ALL
      SELECT 'orders_customers', 0,
             (SELECT count(*) FROM raw_customers WHERE customer_id = placed.customer_id)
      FROM raw_orders AS placed
      UNION ALL
      SELECT 'products_translation', 1,
             (SELECT count(*) FROM clean_category_translation
              WHERE product_category_name = product.product_category_name)
      FROM filled_products AS product) AS matched(join_name, kept, partners)
GROUP BY join_name

SELECT column_name, value_text, count(*) AS row_count,
       first_value(value_text) OVER commonest AS usual_text,
       first_value(count(*)) OVER commonest AS usual_rows
FROM (SELECT 'order_status', order_status FROM raw_orders
      UNION ALL SELECT 'payment_type', payment_type FROM raw_order_payment
      UNION ALL SELECT 'customer_city', customer_city FROM raw_customers
      UNION ALL SELECT 'customer_state', customer_state FROM raw_customers
      UNION ALL SELECT 'seller_city', seller_city FROM raw_sellers
      UNION ALL SELECT 'seller_state', seller_state FROM raw_sellers
      UNION ALL SELECT 'product_category_name', product_category_name FROM raw_products
     ) AS cells(column_name, value_text)
GROUP BY 1, 2
WINDOW commonest AS (PARTITION BY column_name, lower(trim(value_text, ' '))
                     ORDER BY count(*) DESC, value_text)
QUALIFY value_text <> usual_text

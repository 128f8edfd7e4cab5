SELECT order_id, order_item_id, product_id, seller_id, order_status, full_date, year_quarter,
       is_weekend, customer_unique_id, customer_state, customer_location, product_category_name,
       product_category_name_english, price, freight_value, line_value AS total_item_value
FROM customer_lines
JOIN dim_date USING (full_date, year_quarter)
LEFT JOIN dim_product USING (product_id)

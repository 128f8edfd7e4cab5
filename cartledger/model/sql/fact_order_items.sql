SELECT order_id, order_item_id, customer_id, product_id, seller_id,
       strftime(order_purchase_timestamp, '%Y%m%d')::INT AS order_date_key,
       order_purchase_timestamp, order_approved_at, order_delivered_customer_date,
       order_estimated_delivery_date, price, freight_value,
       price + freight_value AS total_item_value, payment_value, order_status,
       delivery_time_days, target_delivery_time_days
FROM joined_lines

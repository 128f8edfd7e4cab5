SELECT *,
       floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)::INT
           AS delivery_time_days,
       floor(epoch(order_estimated_delivery_date - order_purchase_timestamp) / 86400)::INT
           AS target_delivery_time_days,
       delivery_time_days > target_delivery_time_days AS is_late
FROM (SELECT order_id, customer_id, order_status, COLUMNS('_(timestamp|at|date)$')::TIMESTAMP
      FROM raw_orders)

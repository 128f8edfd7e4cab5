WITH judged AS (
    SELECT DISTINCT *,
           CASE WHEN order_id IS NULL THEN 'missing_order_id'
                WHEN list_bool_or([
                    strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM text
                    FOR text IN [order_purchase_timestamp, order_approved_at,
                                 order_delivered_carrier_date, order_delivered_customer_date,
                                 order_estimated_delivery_date]]) THEN 'malformed_time'
           END AS reject_reason
    FROM order_updates)
SELECT * EXCLUDE (reject_reason),
       floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)::INT
           AS delivery_time_days,
       floor(epoch(order_estimated_delivery_date - order_purchase_timestamp) / 86400)::INT
           AS target_delivery_time_days,
       delivery_time_days > target_delivery_time_days AS is_late,
       reject_reason
FROM (SELECT update_id, exported_at, order_id, customer_id, order_status, reject_reason,
             if(reject_reason IS NULL, COLUMNS('^order_.*_(timestamp|at|date)$'), NULL)::TIMESTAMP
      FROM judged)

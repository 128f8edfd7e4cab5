WITH placed AS (
    SELECT full_date AS bought, order_delivered_customer_date::DATE AS delivered,
           order_estimated_delivery_date::DATE AS promised
    FROM dated_orders WHERE is_counted AND full_date IS NOT NULL)
SELECT day AS full_date,
       (SELECT count(*) FROM placed WHERE bought = day) AS placed_orders,
       (SELECT count(*) FROM placed WHERE delivered = day) AS delivered_orders,
       count(bought) AS open_orders,
       count(*) FILTER (promised < day) AS overdue_orders
FROM (SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS day
      FROM placed)
LEFT JOIN placed ON bought <= day AND coalesce(delivered, 'infinity') > day
GROUP BY day

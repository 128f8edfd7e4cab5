SELECT person AS customer_unique_id, order_id, order_date,
       (row_number() OVER history)::INT AS order_number,
       (order_date - lag(order_date) OVER history)::INT AS days_since_previous,
       (order_date - min(order_date) OVER history)::INT AS days_since_first
FROM (SELECT person, order_id, min(order_purchase_timestamp) AS placed, min(full_date) AS order_date
      FROM known_purchases GROUP BY ALL)
WINDOW history AS (PARTITION BY person ORDER BY placed, order_id)

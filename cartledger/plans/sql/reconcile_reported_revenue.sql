WITH exported AS (SELECT order_id, price + freight_value AS worth FROM clean_order_items),
with_order AS (SELECT * FROM exported JOIN clean_orders USING (order_id)),
paid AS (
  SELECT with_order.* FROM with_order LEFT JOIN clean_order_payments AS payments
    ON payments.order_id = with_order.order_id AND payment_sequential = 1),
kept AS (SELECT * FROM paid WHERE order_status NOT IN ('canceled', 'unavailable')),
in_calendar AS (SELECT * FROM kept WHERE year(order_purchase_timestamp) BETWEEN 2016 AND 2020),
held AS (
  SELECT 1 AS step, worth FROM exported UNION ALL SELECT 2, worth FROM with_order
  UNION ALL SELECT 3, worth FROM paid UNION ALL SELECT 4, worth FROM kept
  UNION ALL SELECT 5, worth FROM in_calendar
  UNION ALL SELECT 6, worth FROM in_calendar JOIN raw_customers USING (customer_id)),
passed_on AS (
  SELECT 2 AS step, worth FROM exported SEMI JOIN clean_orders USING (order_id)
  UNION ALL SELECT 3, worth FROM with_order UNION ALL SELECT * FROM held WHERE step IN (1, 4, 5)
  UNION ALL SELECT 6, worth FROM in_calendar SEMI JOIN raw_customers USING (customer_id)),
totals AS (
  SELECT step, stage, count(held.step) AS line_count, count(held.step) - count(worth) AS unvalued_lines,
         coalesce(sum(worth), 0) AS total,
         (SELECT coalesce(sum(worth), 0) FROM passed_on WHERE passed_on.step = stages.step) AS once
  FROM (VALUES (1, 'exported'), (2, 'with_order'), (3, 'fact'), (4, 'counted'), (5, 'in_calendar'),
               (6, 'with_customer')) AS stages(step, stage)
  LEFT JOIN held USING (step) GROUP BY stages.step, stage)
SELECT step, stage, line_count, unvalued_lines, CAST(total AS DECIMAL(20, 2)) AS revenue,
       CAST(coalesce(lag(total) OVER (ORDER BY step) - once, 0) AS DECIMAL(20, 2)) AS revenue_lost,
       CAST(total - once AS DECIMAL(20, 2)) AS revenue_added
FROM totals

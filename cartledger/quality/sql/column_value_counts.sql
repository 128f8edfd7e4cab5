SELECT column_name, value_text, count(*) AS row_count,
       (rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC))::INT AS frequency_rank
FROM (SELECT 'order_status', order_status FROM clean_orders
      UNION ALL SELECT 'is_late', is_late::VARCHAR FROM clean_orders
      UNION ALL SELECT 'payment_type', payment_type FROM raw_order_payment
      UNION ALL SELECT 'review_score', review_score::VARCHAR FROM raw_order_reviews
     ) AS cells(column_name, value_text)
WHERE value_text IS NOT NULL
GROUP BY 1, 2

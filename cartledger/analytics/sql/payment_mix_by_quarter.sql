SELECT year_quarter, payment_type, payments, orders, paid_value,
       ratio(100 * paid_value, in_quarter) AS share_pct, average_installments
FROM (SELECT year_quarter, payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
             sum(payment_value)::DECIMAL(20, 2) AS paid_value,
             sum(paid_value) OVER (PARTITION BY year_quarter) AS in_quarter,
             ratio(sum(payment_installments), count(payment_installments)) AS average_installments
      FROM clean_order_payments JOIN dated_orders USING (order_id)
      WHERE is_counted AND in_calendar
      GROUP BY 1, 2)

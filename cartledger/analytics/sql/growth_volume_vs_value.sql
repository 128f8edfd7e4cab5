SELECT year_quarter, revenue, orders,
       (revenue - earlier_revenue)::DECIMAL(20, 2) AS revenue_change,
       CASE WHEN revenue IS NOT NULL
            THEN ratio((orders - earlier_orders) * earlier_revenue, earlier_orders)
       END AS volume_effect,
       (revenue_change - volume_effect)::DECIMAL(20, 2) AS value_effect,
       CASE abs(volume_effect) > abs(value_effect) WHEN true THEN 'volume' WHEN false THEN 'value'
       END AS main_driver
FROM (SELECT year_quarter, total_transaction_value AS revenue, total_orders AS orders,
             previous_quarter_value AS earlier_revenue,
             lag(total_orders) OVER (ORDER BY year_quarter) AS earlier_orders
      FROM kpi_transaction_value_qoq)

SELECT year_quarter, total_transaction_value AS reported_revenue, revenue_without_repeats,
       (reported_revenue - revenue_without_repeats)::DECIMAL(20, 2) AS overstated_revenue,
       ratio(100 * overstated_revenue, revenue_without_repeats) AS overstated_pct
FROM kpi_transaction_value_qoq
JOIN (SELECT year_quarter, sum(price + freight_value)::DECIMAL(20, 2) AS revenue_without_repeats
      FROM (SELECT DISTINCT * FROM clean_order_items)
      JOIN (SELECT DISTINCT order_id, year_quarter FROM dated_orders WHERE is_counted)
          USING (order_id)
      GROUP BY ALL) USING (year_quarter)

SELECT section, label, amount::DECIMAL(20, 2) AS amount
FROM (SELECT 'kpi_cards', measure, current_value FROM kpi_cards
      UNION ALL
      SELECT 'clv_trend', year_quarter, average_clv FROM clv_trend
      UNION ALL
      SELECT 'retention_trend', year_quarter, retention_rate_pct FROM retention_trend
      UNION ALL
      SELECT 'running_revenue_by_week', printf('%s/%02d', year_quarter, week_of_quarter),
             running_revenue
      FROM running_revenue_by_week
      UNION ALL
      SELECT 'revenue_by_state', customer_state, revenue FROM revenue_by_state
      UNION ALL
      SELECT 'kpi_customer_acquisition_qoq', year_quarter, new_customers
      FROM kpi_customer_acquisition_qoq) AS points(section, label, amount)

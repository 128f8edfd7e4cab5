SELECT year_quarter, total_transaction_value, total_orders, aov, transaction_value_growth_pct,
       new_customers, acquisition_growth_pct, active_customers, retained_customers,
       retention_rate_pct, average_clv, repeat_rate_pct
FROM (SELECT DISTINCT year_quarter FROM dim_date)
LEFT JOIN kpi_transaction_value_qoq USING (year_quarter)
LEFT JOIN kpi_customer_acquisition_qoq USING (year_quarter)
LEFT JOIN kpi_customer_retention_qoq USING (year_quarter)
LEFT JOIN cohort_measures USING (year_quarter)

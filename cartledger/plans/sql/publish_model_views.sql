SELECT view_name, row_count, column_count, control::DECIMAL(20, 2) AS control_total
FROM (SELECT 'dim_date', count(*), 12, sum(date_key)::BIGINT FROM dim_date
      UNION ALL
      SELECT 'dim_customer', count(*), 6, sum(length(customer_location))::BIGINT FROM dim_customer
      UNION ALL
      SELECT 'fact_order_items', count(*), 17, sum(total_item_value) FROM fact_order_items
      UNION ALL
      SELECT 'kpi_transaction_value_qoq', count(*), 8, sum(total_transaction_value)
      FROM kpi_transaction_value_qoq
      UNION ALL
      SELECT 'kpi_customer_acquisition_qoq', count(*), 6, sum(new_customers)::BIGINT
      FROM kpi_customer_acquisition_qoq
      UNION ALL
      SELECT 'kpi_customer_retention_qoq', count(*), 6, sum(retained_customers)::BIGINT
      FROM kpi_customer_retention_qoq
      UNION ALL
      SELECT 'kpi_customer_lifetime_value', count(*), 10, sum(customer_lifetime_value)
      FROM kpi_customer_lifetime_value) AS views(view_name, row_count, column_count, control)

SELECT customer_unique_id, total_orders, customer_lifetime_value, is_repeat_customer,
       first_order_date, last_order_date
FROM kpi_customer_lifetime_value

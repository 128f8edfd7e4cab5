SELECT customer_unique_id, (max(last_order_date) OVER () - last_order_date)::INT AS recency_days,
       total_orders, total_revenue,
       (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER ())::INT
           AS monetary_score
FROM kpi_customer_lifetime_value
WHERE COLUMNS('unique_id|total_revenue|last_order_date') IS NOT NULL

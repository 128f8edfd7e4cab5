WITH restated AS (
    SELECT year_quarter, sum(price + freight_value) AS revenue, count(DISTINCT order_id) AS orders
    FROM clean_order_items
    JOIN upsert_order_updates USING (order_id)
    LEFT JOIN (FROM clean_order_payments WHERE payment_sequential = 1) USING (order_id)
    JOIN dim_date ON full_date = order_purchase_timestamp::DATE
    WHERE order_status NOT IN ('canceled', 'unavailable')
    GROUP BY ALL)
SELECT year_quarter,
       coalesce(total_transaction_value, 0)::DECIMAL(20, 2) AS value_before,
       coalesce(revenue, 0)::DECIMAL(20, 2) AS value_after,
       (value_after - value_before)::DECIMAL(20, 2) AS value_change,
       coalesce(total_orders, 0) AS orders_before, coalesce(orders, 0) AS orders_after
FROM kpi_transaction_value_qoq FULL JOIN restated USING (year_quarter)

SELECT year_month, customer_state,
       sum(line_value)::DECIMAL(20, 2) AS revenue,
       sum(line_value - freight_value)::DECIMAL(20, 2) AS gross_profit,
       ratio(100 * gross_profit, revenue) AS gross_margin_pct,
       count(DISTINCT order_id) AS orders, ratio(revenue, orders) AS aov,
       count(DISTINCT customer_unique_id) AS customers
FROM customer_lines JOIN dim_date USING (full_date)
WHERE is_weekend AND year = 2018 AND customer_state IN ('QB', 'XV')
GROUP BY 1, 2

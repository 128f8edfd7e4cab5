SELECT year_quarter, quarter_number,
       sum(line_value)::DECIMAL(20, 2) AS revenue,
       sum(line_value - freight_value)::DECIMAL(20, 2) AS gross_profit,
       count(DISTINCT order_id) AS orders, ratio(revenue, orders) AS aov,
       count(DISTINCT customer_unique_id) AS customers
FROM customer_lines
WHERE in_calendar
GROUP BY 1, 2

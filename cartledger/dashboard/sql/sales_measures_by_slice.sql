SELECT grouping(year_quarter, customer_state, category)::INT AS slice_level,
       year_quarter, customer_state, category,
       sum(line_value)::DECIMAL(20, 2) AS revenue,
       sum(line_value - freight_value)::DECIMAL(20, 2) AS gross_profit,
       ratio(100 * gross_profit, revenue) AS gross_margin_pct,
       count(DISTINCT order_id) AS orders, ratio(revenue, orders) AS aov,
       count(DISTINCT customer_unique_id) AS customers
FROM customer_lines
WHERE in_calendar
GROUP BY CUBE (year_quarter, customer_state, category)
HAVING count(*) > 0

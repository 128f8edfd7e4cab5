SELECT full_date, count(*) AS line_count, sum(line_value)::DECIMAL(20, 2) AS revenue,
       count(DISTINCT order_id) AS orders, ratio(revenue, orders) AS aov
FROM counted_lines
WHERE in_calendar
GROUP BY full_date

SELECT full_date, year_quarter, sum(line_value)::DECIMAL(20, 2) AS revenue,
       (sum(revenue) OVER (PARTITION BY year_quarter ORDER BY full_date))::DECIMAL(20, 2)
           AS running_revenue
FROM customer_lines
WHERE in_calendar
GROUP BY 1, 2

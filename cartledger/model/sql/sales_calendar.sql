SELECT dim_date.*, count(DISTINCT order_id) AS orders, sum(line_value)::DECIMAL(20, 2) AS revenue
FROM dim_date LEFT JOIN counted_lines USING (full_date)
GROUP BY ALL

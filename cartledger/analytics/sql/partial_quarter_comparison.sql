WITH quarters AS (
    SELECT year_quarter, quarter_number, days_compared,
           sum(line_value)::DECIMAL(20, 2) AS full_revenue,
           (sum(line_value) FILTER (day_of_quarter <= days_compared))::DECIMAL(20, 2)
               AS revenue_to_day,
           count(DISTINCT order_id) FILTER (day_of_quarter <= days_compared) AS orders_to_day
    FROM (SELECT *, (arg_max(day_of_quarter, full_date) OVER ())::INT AS days_compared
          FROM counted_lines WHERE in_calendar)
    GROUP BY ALL)
SELECT now.* EXCLUDE (quarter_number),
       ratio(100 * (now.revenue_to_day - was.revenue_to_day), was.revenue_to_day) AS growth_pct
FROM quarters AS now LEFT JOIN quarters AS was ON was.quarter_number = now.quarter_number - 1

SELECT year_quarter, count(*) AS active_customers,
       count(*) FILTER (cohort = quarter_number) AS new_customers,
       count(*) FILTER (is_retained AND year_quarter > '2016-Q1') AS retained_customers
FROM active_quarters
WHERE in_calendar
GROUP BY year_quarter

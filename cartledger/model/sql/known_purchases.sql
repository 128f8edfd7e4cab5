SELECT DISTINCT customer_unique_id AS person, order_id, order_purchase_timestamp, full_date,
       year_quarter, quarter_number, in_calendar
FROM customer_lines
WHERE customer_unique_id IS NOT NULL AND full_date IS NOT NULL

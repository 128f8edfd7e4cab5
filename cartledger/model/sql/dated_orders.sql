SELECT *,
       order_purchase_timestamp::DATE AS full_date,
       year(full_date) || '-Q' || quarter(full_date) AS year_quarter,
       year(full_date) * 4 + quarter(full_date) AS quarter_number,
       full_date - date_trunc('quarter', full_date)::DATE + 1 AS day_of_quarter,
       year(full_date) BETWEEN 2016 AND 2020 AS in_calendar,
       order_status NOT IN ('canceled', 'unavailable') AS is_counted
FROM clean_orders

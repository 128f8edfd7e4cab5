SELECT (step - 1) // 4 || '-Q' || (step - 1) % 4 + 1 AS year_quarter,
       count(person) AS active_customers,
       count(person) FILTER (cohort = step) AS new_customers,
       count(person) FILTER (is_retained) AS retained_customers,
       count(person) FILTER (cohort < step AND NOT is_retained) AS won_back_customers,
       (SELECT count(*) FROM active_quarters WHERE quarter_number = step - 1 AND NOT comes_back)
           AS lapsed_customers
FROM (SELECT unnest(generate_series(min(quarter_number), max(quarter_number))) AS step
      FROM active_quarters)
LEFT JOIN active_quarters ON quarter_number = step
GROUP BY step

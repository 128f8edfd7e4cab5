SELECT *, min(quarter_number) OVER history AS cohort,
       min(year_quarter) OVER history AS cohort_quarter,
       coalesce(lag(quarter_number) OVER history = quarter_number - 1, false) AS is_retained,
       coalesce(lead(quarter_number) OVER history = quarter_number + 1, false) AS comes_back
FROM (SELECT DISTINCT person, year_quarter, quarter_number, in_calendar FROM known_purchases)
WINDOW history AS (PARTITION BY person ORDER BY quarter_number)

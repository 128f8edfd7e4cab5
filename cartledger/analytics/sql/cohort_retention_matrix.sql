WITH shown AS (FROM active_quarters WHERE in_calendar AND cohort_quarter >= '2016'),
cells AS (
    SELECT cohort, cohort_quarter, count(DISTINCT person) AS cohort_size,
           unnest(generate_series(cohort, (SELECT max(quarter_number) FROM shown)))
               AS quarter_number
    FROM shown GROUP BY 1, 2)
SELECT cohort_quarter, (quarter_number - cohort)::INT AS quarters_since, cohort_size,
       count(person) AS active_customers,
       ratio(100 * active_customers, cohort_size) AS retention_pct
FROM cells LEFT JOIN shown USING (cohort, cohort_quarter, quarter_number)
GROUP BY 1, 2, 3

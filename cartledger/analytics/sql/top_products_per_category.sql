SELECT year_quarter, category,
       (row_number() OVER (PARTITION BY year_quarter, category
                           ORDER BY sum(line_value) DESC, product_id))::INT AS product_rank,
       product_id, sum(line_value)::DECIMAL(20, 2) AS revenue, count(*) AS units
FROM counted_lines
WHERE in_calendar AND product_id IS NOT NULL
GROUP BY year_quarter, category, product_id
HAVING revenue IS NOT NULL
QUALIFY product_rank <= 3

SELECT * EXCLUDE (overall), ratio(100 * cumulative_value, overall) AS cumulative_share_pct
FROM (SELECT customer_unique_id, customer_lifetime_value, rank() OVER downwards AS value_rank,
             (sum(total_revenue) OVER downwards)::DECIMAL(20, 2) AS cumulative_value,
             sum(total_revenue) OVER () AS overall
      FROM kpi_customer_lifetime_value
      WHERE customer_unique_id IS NOT NULL AND total_revenue IS NOT NULL
      WINDOW downwards AS (ORDER BY total_revenue DESC))

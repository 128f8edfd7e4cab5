SELECT customer_state, count(*) AS customers,
       count(*) FILTER (is_repeat_customer) AS repeat_customers,
       ratio(sum(total_revenue), count(total_revenue)) AS average_clv,
       ratio(100 * repeat_customers, customers) AS repeat_rate_pct
FROM (SELECT DISTINCT customer_state, customer_unique_id AS person FROM customer_lines)
JOIN kpi_customer_lifetime_value ON person IS NOT DISTINCT FROM customer_unique_id
GROUP BY 1

SELECT count(*) AS customers, count(*) FILTER (is_repeat_customer) AS repeat_customers,
       ratio(sum(total_revenue), count(total_revenue)) AS average_clv,
       ratio(100 * repeat_customers, customers) AS repeat_rate_pct
FROM kpi_customer_lifetime_value

SELECT year_quarter, year * 4 + quarter AS quarter_number, count(*) AS customers,
       ratio(sum(total_revenue), count(total_revenue)) AS average_clv,
       ratio(100 * sum(is_repeat_customer::INT), customers) AS repeat_rate_pct
FROM kpi_customer_lifetime_value JOIN dim_date ON first_order_date = full_date
GROUP BY 1, 2

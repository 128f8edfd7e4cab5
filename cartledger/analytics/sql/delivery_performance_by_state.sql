SELECT year_quarter, customer_state, count(*) AS deliveries,
       count(*) FILTER (is_late) AS late_deliveries,
       ratio(100 * late_deliveries, deliveries) AS late_pct,
       ratio(sum(delivery_time_days), deliveries) AS average_delivery_days,
       ratio(sum(target_delivery_time_days), deliveries) AS average_target_days,
       list_sort(list(delivery_time_days))[(deliveries + 1) // 2] AS median_delivery_days,
       list_sort(list(delivery_time_days))[(deliveries * 9 + 9) // 10] AS p90_delivery_days
FROM dated_orders JOIN raw_customers USING (customer_id)
WHERE is_late IS NOT NULL
GROUP BY 1, 2

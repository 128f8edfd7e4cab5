SELECT year_quarter, is_late, count(*) AS deliveries,
       ratio(sum(approval), 3600 * count(*)) AS approval_hours,
       ratio(sum(handling), 3600 * count(*)) AS handling_hours,
       ratio(sum(transit), 3600 * count(*)) AS transit_hours
FROM (SELECT year_quarter, is_late,
             epoch(order_approved_at - order_purchase_timestamp)::BIGINT AS approval,
             epoch(order_delivered_carrier_date - order_approved_at)::BIGINT AS handling,
             epoch(order_delivered_customer_date - order_delivered_carrier_date)::BIGINT AS transit
      FROM dated_orders)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY 1, 2

SELECT now.year_quarter,
       now.revenue, ratio(100 * (now.revenue - was.revenue), was.revenue) AS revenue_qoq_pct,
       now.orders, ratio(100 * (now.orders - was.orders), was.orders) AS orders_qoq_pct,
       now.customers,
       ratio(100 * (now.customers - was.customers), was.customers) AS customers_qoq_pct
FROM quarterly_measures AS now
LEFT JOIN quarterly_measures AS was ON was.quarter_number = now.quarter_number - 1

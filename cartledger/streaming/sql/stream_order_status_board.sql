SELECT order_status, count(*) AS orders, count(*) FILTER (is_late) AS late_orders,
       max(exported_at) AS newest_export
FROM latest_versions
GROUP BY ALL

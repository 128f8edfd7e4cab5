SELECT *
FROM clean_order_items
JOIN dated_orders USING (order_id)
LEFT JOIN (FROM clean_order_payments WHERE payment_sequential = 1) USING (order_id)

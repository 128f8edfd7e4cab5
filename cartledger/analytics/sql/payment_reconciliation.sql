SELECT order_id,
       sum(price + freight_value)::DECIMAL(20, 2) AS item_total,
       sum(payment_value)::DECIMAL(20, 2) AS paid_total,
       (sum(payment_value) FILTER (payment_sequential = 1))::DECIMAL(20, 2) AS first_payment_total,
       count(is_payment) AS payment_rows,
       (paid_total - item_total)::DECIMAL(20, 2) AS difference,
       CASE sign(difference) WHEN 0 THEN 'matched' WHEN 1 THEN 'overpaid' WHEN -1 THEN 'underpaid'
            ELSE 'incomplete' END AS outcome
FROM (FROM clean_order_items
      UNION ALL BY NAME
      SELECT *, true AS is_payment FROM clean_order_payments)
WHERE order_id IS NOT NULL
GROUP BY order_id

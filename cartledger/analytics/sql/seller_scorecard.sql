WITH sales AS (
    SELECT seller_id, sum(line_value)::DECIMAL(20, 2) AS revenue,
           count(DISTINCT order_id) AS orders, count(DISTINCT product_id) AS products,
           count(DISTINCT order_id) FILTER (order_delivered_carrier_date > shipping_limit_date)
               AS late_handover_orders
    FROM counted_lines WHERE seller_id IS NOT NULL GROUP BY ALL),
scores AS (
    SELECT seller_id, count(review_score) AS reviews,
           ratio(sum(review_score), reviews) AS average_score
    FROM (SELECT DISTINCT seller_id, order_id FROM counted_lines)
    LEFT JOIN raw_order_reviews USING (order_id)
    GROUP BY 1)
SELECT seller_id, seller_state, revenue, orders, products, late_handover_orders, reviews,
       average_score
FROM sales
JOIN scores USING (seller_id)
LEFT JOIN (SELECT seller_id, min(seller_state) AS seller_state FROM raw_sellers GROUP BY ALL)
    USING (seller_id)

SELECT order_id, order_status, order_purchase_timestamp,
       coalesce(COLUMNS('item_rows|sellers'), 0), item_total,
       coalesce(payment_rows, 0) AS payment_rows, paid_total,
       coalesce(review_rows, 0) AS review_rows, latest_review_score
FROM clean_orders
LEFT JOIN payment_reconciliation USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS item_rows, count(DISTINCT seller_id) AS sellers
           FROM clean_order_items GROUP BY ALL) USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS review_rows,
                  any_value(review_score
                            ORDER BY review_answer_timestamp DESC NULLS LAST, review_score)
                      AS latest_review_score
           FROM clean_order_reviews GROUP BY ALL) USING (order_id)

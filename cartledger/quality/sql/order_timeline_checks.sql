SELECT defect, count(*) AS row_count, count(*) FILTER (found) AS defective_rows,
       min(order_id) FILTER (found) AS example_order_id
FROM (SELECT order_id,
             bought IS NULL AS no_purchase_time,
             approved < bought AS approved_before_purchase,
             handed_over < approved AS handed_over_before_approval,
             delivered < bought AS delivered_before_purchase,
             delivered < handed_over AS delivered_before_handover,
             promised < bought AS promised_before_purchase,
             status = 'delivered' AND delivered IS NULL AS delivered_without_time,
             status <> 'delivered' AND delivered IS NOT NULL AS delivery_time_in_other_status
      FROM clean_orders
          AS o(order_id, customer_id, status, bought, approved, handed_over, delivered, promised))
     UNPIVOT INCLUDE NULLS (found FOR defect IN (* EXCLUDE (order_id)))
GROUP BY defect

SELECT table_name, column_name, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (SELECT *, nullif(cell, 'NaN') AS v
      FROM (SELECT 'raw_order_items' AS table_name, *
            FROM (SELECT COLUMNS('item_id|price|value')::DOUBLE FROM raw_order_items)
                 UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
            UNION ALL
            SELECT 'raw_order_payment', *
            FROM (SELECT COLUMNS('sequential|installments|value')::DOUBLE FROM raw_order_payment)
                 UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
            UNION ALL
            SELECT 'raw_order_reviews', 'review_score', review_score FROM raw_order_reviews
            UNION ALL
            SELECT 'raw_products', *
            FROM (SELECT * EXCLUDE (product_id, product_category_name) FROM raw_products)
                 UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))))
GROUP BY ALL

SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
FROM (SELECT DISTINCT order_id, product_id FROM joined_lines
      WHERE is_counted AND product_id IS NOT NULL)

SELECT *,
       price + freight_value AS line_value,
       coalesce((SELECT min(product_category_name) FROM raw_products AS listed
                 WHERE listed.product_id = joined_lines.product_id), 'Unknown') AS category
FROM joined_lines
WHERE is_counted

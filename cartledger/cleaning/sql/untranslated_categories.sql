SELECT product_category_name,
       count(*) AS product_rows,
       product_category_name IN (SELECT #1 FROM hand_translations) AS covered_by_hand
FROM filled_products ANTI JOIN raw_category_name_translation USING (product_category_name)
GROUP BY product_category_name

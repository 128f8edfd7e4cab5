SELECT * EXCLUDE (raw_category)
FROM filled_products LEFT JOIN clean_category_translation USING (product_category_name)

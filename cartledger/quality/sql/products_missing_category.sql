SELECT * FROM raw_products WHERE product_category_name IS NULL

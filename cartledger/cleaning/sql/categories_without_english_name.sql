SELECT product_category_name, count(*) AS product_rows
FROM filled_products
ANTI JOIN (FROM clean_category_translation WHERE product_category_name_english IS NOT NULL)
    USING (product_category_name)
GROUP BY ALL

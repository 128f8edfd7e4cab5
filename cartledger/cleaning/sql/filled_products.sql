SELECT product_id,
       coalesce(product_category_name, 'Unknown') AS product_category_name,
       nullif(product_name_lenght, 'NaN') AS product_name_length,
       nullif(product_description_lenght, 'NaN') AS product_description_length,
       nullif(COLUMNS('_(qty|g|cm)$'), 'NaN'),
       product_category_name AS raw_category
FROM raw_products

SELECT * REPLACE (
    lpad(seller_zip_code_prefix, greatest(5, length(seller_zip_code_prefix))::INT, '0')
        AS seller_zip_code_prefix)
FROM raw_sellers

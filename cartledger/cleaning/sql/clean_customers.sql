SELECT * REPLACE (
    lpad(customer_zip_code_prefix, greatest(5, length(customer_zip_code_prefix))::INT, '0')
        AS customer_zip_code_prefix)
FROM raw_customers

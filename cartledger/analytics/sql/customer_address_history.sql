WITH sightings AS (
    SELECT customer_unique_id, order_purchase_timestamp AS valid_from,
           min([customer_zip_code_prefix, customer_state]) AS address
    FROM clean_orders JOIN clean_customers USING (customer_id)
    WHERE COLUMNS('unique_id|prefix|customer_state|purchase') IS NOT NULL
    GROUP BY ALL),
moves AS (
    FROM sightings
    QUALIFY address IS DISTINCT FROM
        (lag(address) OVER (PARTITION BY customer_unique_id ORDER BY valid_from)))
SELECT customer_unique_id, (row_number() OVER history)::INT AS version,
       address[1] AS customer_zip_code_prefix, address[2] AS customer_state, valid_from,
       lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM moves
WINDOW history AS (PARTITION BY customer_unique_id ORDER BY valid_from)

SELECT * REPLACE (
    order_item_id::INT AS order_item_id,
    shipping_limit_date::TIMESTAMP AS shipping_limit_date,
    (round_even(nullif(price, 'NaN') * 100, 0)::BIGINT * 0.01)::DECIMAL(10, 2) AS price,
    (round_even(nullif(freight_value, 'NaN') * 100, 0)::BIGINT * 0.01)::DECIMAL(10, 2)
        AS freight_value)
FROM raw_order_items

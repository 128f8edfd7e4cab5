SELECT * REPLACE (
    payment_sequential::INT AS payment_sequential,
    payment_installments::INT AS payment_installments,
    (round_even(nullif(payment_value, 'NaN') * 100, 0)::BIGINT * 0.01)::DECIMAL(12, 2)
        AS payment_value)
FROM raw_order_payment

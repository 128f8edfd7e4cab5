WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour
    FROM products_bought_together),
reached AS (
    SELECT product_id, product_id AS origin FROM basket_contents
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (product_id) WHERE origin < neighbour)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY family_id) AS family_size
FROM reached
GROUP BY product_id

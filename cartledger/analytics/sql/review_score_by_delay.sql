SELECT delivery_time_days - target_delivery_time_days AS days_over, count(*) AS reviews,
       count(*) FILTER (review_score <= 2) AS low_reviews,
       count(review_comment_message) AS commented_reviews,
       ratio(sum(review_score), reviews) AS average_score
FROM raw_order_reviews JOIN clean_orders USING (order_id)
WHERE review_score IS NOT NULL
GROUP BY 1

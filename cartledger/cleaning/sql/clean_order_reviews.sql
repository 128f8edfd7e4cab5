SELECT * REPLACE (
    review_score::INT AS review_score,
    coalesce(review_comment_title, 'No title') AS review_comment_title,
    coalesce(review_comment_message, 'No comment') AS review_comment_message,
    review_creation_date::TIMESTAMP AS review_creation_date,
    review_answer_timestamp::TIMESTAMP AS review_answer_timestamp)
FROM raw_order_reviews

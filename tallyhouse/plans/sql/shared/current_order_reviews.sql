SELECT * FROM raw_order_reviews
WHERE $populated(review_id) AND $populated(order_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY review_id, order_id
    ORDER BY _loaded_at DESC, review_score DESC, review_comment_title DESC,
        review_comment_message DESC, review_creation_date DESC, review_answer_timestamp DESC
)

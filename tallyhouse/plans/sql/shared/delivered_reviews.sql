SELECT
    record['review_id'] AS review_id,
    record['order_id'] AS order_id,
    record['review_score'] AS review_score,
    record['review_comment_title'] AS review_comment_title,
    record['review_comment_message'] AS review_comment_message,
    record['review_creation_date'] AS review_creation_date,
    record['review_answer_timestamp'] AS review_answer_timestamp,
    file_path AS _source_file
FROM $landed_records
WHERE source_name = 'order_reviews'

SELECT
    review_id,
    order_id,
    $as_int(raw.review_score) AS review_score,
    review_comment_title,
    review_comment_message,
    $as_timestamp(raw.review_creation_date)::DATE AS review_request_date,
    $as_timestamp(raw.review_answer_timestamp) AS review_answered_at,
    _source_file, _loaded_at
FROM raw_order_reviews AS raw
WHERE (raw.review_score IS NULL) = ($as_int(raw.review_score) IS NULL)
    AND (raw.review_creation_date IS NULL) = ($as_timestamp(raw.review_creation_date) IS NULL)
    AND (raw.review_answer_timestamp IS NULL) = ($as_timestamp(raw.review_answer_timestamp) IS NULL)

WITH answers AS (SELECT * FROM api_responses)
SELECT requested_id, item_no, id, retrieved_at, published_at, title
FROM {{answer_records}}
WHERE NOT is_tombstone

WITH answers AS (SELECT * FROM api_responses)
SELECT
    requested_id, id, kind, etag, retrieved_at, is_tombstone, published_at, title, channel_id, note
FROM {{answer_records}}

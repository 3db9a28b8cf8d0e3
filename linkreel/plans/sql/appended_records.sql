-- Part: what a run on the recorded day appends for the ids of an enclosing `requests`.
SELECT
    id, kind, etag, retrieved_at, is_tombstone, published_at, title, channel_id,
    '2024-02-01' AS creation_date
FROM {{requested_records}}

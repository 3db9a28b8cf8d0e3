SELECT
    id, store, etag, retrieved_at,
    snippet IS NULL AS is_tombstone,
    snippet.title AS title,
    snippet.channelId AS channel_id,
    snippet.categoryId AS category_id
FROM {{current_records}}

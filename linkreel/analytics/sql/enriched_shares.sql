SELECT
    link_id,
    video_id,
    shared_at,
    CASE
        WHEN id IS NULL THEN 'pending' WHEN snippet IS NULL THEN 'tombstone' ELSE 'hit'
    END AS status,
    retrieved_at,
    snippet.title AS title,
    snippet.channelId AS channel_id,
    trunc((epoch_us(shared_at) - epoch_us(snippet.publishedAt)) / 1e6)::BIGINT AS age_seconds
FROM {{shares}}
LEFT JOIN {{retrievals}} ON id = video_id
QUALIFY row_number() OVER (
    PARTITION BY link_id
    ORDER BY CASE WHEN retrieved_at <= shared_at THEN retrieved_at END DESC NULLS LAST, retrieved_at
) = 1

WITH videos AS (
    SELECT id, retrieved_at, snippet.channelId AS channel_id, snippet.channelTitle AS channel_title
    FROM {{current_records}}
    WHERE snippet.channelId IS NOT NULL
)
SELECT
    channel_id,
    first(channel_title ORDER BY retrieved_at DESC NULLS LAST, id DESC) AS channel_title,
    count(DISTINCT id) AS videos,
    count(DISTINCT link_id) AS shares,
    count(DISTINCT post_id) AS posts,
    count(DISTINCT user_id) AS accounts
FROM videos
LEFT JOIN {{all_mentions}} ON video_id = id
GROUP BY channel_id

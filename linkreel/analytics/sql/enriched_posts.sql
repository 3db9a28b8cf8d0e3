SELECT
    post_id,
    video_id,
    min(posted_at) AS posted_at,
    count(DISTINCT source_table)::INTEGER AS source_tables,
    coalesce(record.status, 'pending') AS status,
    snippet.title AS title,
    snippet.channelId AS channel_id,
    snippet.publishedAt AS published_at
FROM {{post_videos}}
LEFT JOIN {{current_records}} AS record ON id = video_id
GROUP BY ALL

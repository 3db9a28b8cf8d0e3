WITH mentions AS (
    SELECT watch_id AS video_id, 'link' AS source FROM {{parsed_links}} WHERE is_watch
    UNION ALL
    SELECT id.videoId, 'related' FROM related_videos
)
SELECT
    video_id,
    (source = 'link')::BIGINT AS post_stream,
    (source = 'related')::BIGINT AS related_video,
    0::BIGINT AS post_search
FROM mentions

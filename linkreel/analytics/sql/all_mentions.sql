-- Part: every row of the six source tables that gives an id.
SELECT 'validated_links' AS source_table, video_id, link_id, shared_at AS seen_at FROM {{shares}}
UNION ALL BY NAME
SELECT
    'related_videos' AS source_table, id.videoId AS video_id, origin_video_id,
    retrieved_at AS seen_at
FROM related_videos
WHERE id.videoId IS NOT NULL
UNION ALL BY NAME
SELECT source_table, video_id, post_id, user_id, posted_at AS seen_at FROM {{post_videos}}

SELECT
    video_id,
    count(DISTINCT link_id) AS shares,
    count(DISTINCT origin_video_id) AS origins,
    count(DISTINCT post_id) AS posts,
    count(DISTINCT user_id) AS accounts,
    min(seen_at) AS first_seen,
    max(seen_at) AS last_seen
FROM {{all_mentions}}
GROUP BY video_id

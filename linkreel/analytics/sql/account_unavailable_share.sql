SELECT
    user_id,
    count(DISTINCT video_id) AS videos,
    count(DISTINCT id) AS checked,
    count(DISTINCT id) FILTER (status = 'tombstone') AS unavailable,
    unavailable / nullif(checked, 0) AS unavailable_share
FROM {{post_videos}}
LEFT JOIN {{current_records}} ON id = video_id
WHERE user_id IS NOT NULL
GROUP BY user_id

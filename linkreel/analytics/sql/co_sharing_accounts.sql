WITH postings AS (SELECT DISTINCT user_id, posted_at, video_id FROM {{post_videos}})
SELECT
    a.user_id AS user_a,
    b.user_id AS user_b,
    count(DISTINCT a.video_id) AS videos,
    min(least(a.posted_at, b.posted_at)) AS first_at,
    max(greatest(a.posted_at, b.posted_at)) AS last_at
FROM postings AS a
JOIN postings AS b ON a.video_id = b.video_id AND a.user_id < b.user_id
WHERE abs(epoch_us(a.posted_at) - epoch_us(b.posted_at)) <= 60000000
GROUP BY a.user_id, b.user_id
HAVING videos >= 2

WITH crawls AS (
    SELECT origin_video_id, retrieved_at, list_distinct(list(id.videoId)) AS videos
    FROM related_videos
    WHERE origin_video_id IS NOT NULL AND retrieved_at IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        lag(retrieved_at) OVER in_order AS previous_at,
        lag(videos) OVER in_order AS previous,
        flatten(
            list(videos) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        ) AS earlier
    FROM crawls
    WINDOW in_order AS (PARTITION BY origin_video_id ORDER BY retrieved_at)
)
SELECT
    origin_video_id,
    retrieved_at,
    previous_at,
    len(list_intersect(videos, previous)) AS kept,
    len(videos) - kept AS added,
    len(previous) - kept AS dropped,
    len(videos) - len(list_intersect(videos, earlier)) AS first_time
FROM compared
WHERE previous_at IS NOT NULL

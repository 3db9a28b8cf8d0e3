WITH paused AS (
    SELECT
        video_id,
        shared_at,
        shared_at - lag(shared_at) OVER (PARTITION BY video_id ORDER BY shared_at) AS pause
    FROM {{shares}}
    WHERE shared_at IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (
            PARTITION BY video_id ORDER BY shared_at
        ) AS burst
    FROM paused
)
SELECT video_id, min(shared_at) AS started_at, max(shared_at) AS ended_at, count(*) AS shares
FROM numbered
GROUP BY video_id, burst

WITH mentions AS (
    SELECT video_id, creation_date FROM {{shares}}
    UNION ALL
    SELECT id.videoId, creation_date FROM related_videos WHERE id.videoId IS NOT NULL
),
found AS (SELECT video_id, min(creation_date) AS found_on FROM mentions GROUP BY video_id),
events AS (
    SELECT found_on AS creation_date, 1 AS change FROM found
    UNION ALL
    SELECT greatest(found_on, min(creation_date)), -1
    FROM found
    JOIN primary_snippets ON id = video_id
    GROUP BY video_id, found_on
)
SELECT
    creation_date,
    count(*) FILTER (change = 1) AS discovered,
    count(*) FILTER (change = -1) AS settled,
    (sum(sum(change)) OVER (ORDER BY creation_date))::BIGINT AS backlog
FROM events
GROUP BY creation_date

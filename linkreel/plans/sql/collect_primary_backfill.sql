WITH mentions AS (
    SELECT video_id, creation_date FROM {{shares}}
    UNION ALL
    SELECT id.videoId, creation_date FROM related_videos WHERE id.videoId IS NOT NULL
),
requests AS (SELECT video_id, min(creation_date) AS creation_date FROM mentions GROUP BY video_id)
SELECT
    creation_date,
    count(DISTINCT video_id) AS requested,
    count(*) FILTER (NOT is_tombstone) AS hits,
    count(*) FILTER (is_tombstone) AS tombstones,
    count(*) FILTER (id IS NULL) AS unanswered
FROM requests
LEFT JOIN {{requested_records}} ON requested_id = video_id
GROUP BY creation_date

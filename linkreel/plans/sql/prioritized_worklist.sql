WITH shared AS {{shares}},
counted AS (
    SELECT
        video_id,
        (SELECT count(*) FROM shared WHERE shared.video_id = pending.video_id) AS shares,
        (
            SELECT count(DISTINCT origin_video_id)
            FROM related_videos
            WHERE id.videoId = pending.video_id
        ) AS origins
    FROM {{primary_worklist}} AS pending
)
SELECT *, row_number() OVER (ORDER BY shares DESC, origins DESC, video_id) AS priority
FROM counted

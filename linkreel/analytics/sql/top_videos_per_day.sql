WITH counted AS (
    SELECT shared_at::DATE AS share_date, video_id, count(*) AS shares
    FROM {{shares}}
    WHERE shared_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    share_date,
    (row_number() OVER (PARTITION BY share_date ORDER BY shares DESC, video_id))::INTEGER AS place,
    video_id,
    shares,
    coalesce(record.status, 'pending') AS status,
    snippet.title AS title
FROM counted
LEFT JOIN {{current_records}} AS record ON id = video_id
QUALIFY place <= 10

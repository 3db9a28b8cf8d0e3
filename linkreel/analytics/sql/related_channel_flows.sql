WITH channels AS (
    SELECT id, snippet.channelId AS channel_id
    FROM {{current_records}}
    WHERE snippet.channelId IS NOT NULL
)
SELECT
    origin.channel_id AS from_channel,
    listed.channel_id AS to_channel,
    count(*) AS edges,
    count(DISTINCT target) AS target_videos,
    count(*) / sum(count(*)) OVER (PARTITION BY origin.channel_id) AS outflow_share
FROM {{related_edges}}
JOIN channels AS origin ON origin.id = source
JOIN channels AS listed ON listed.id = target
GROUP BY origin.channel_id, listed.channel_id

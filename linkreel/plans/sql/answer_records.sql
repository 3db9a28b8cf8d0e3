-- Part: the records that the rows of an enclosing `answers` give.
WITH readable AS {{readable_answers}},
sources AS (
    SELECT video_id, answered_at, unnest(items) AS source, unnest(range(len(items))) AS item_no
    FROM readable
    UNION ALL
    SELECT video_id, answered_at, envelope, NULL FROM readable WHERE len(items) = 0
)
SELECT
    video_id AS requested_id,
    item_no::INTEGER AS item_no,
    item_no IS NULL AS is_tombstone,
    CASE WHEN is_tombstone THEN video_id ELSE source ->> '$.id' END AS id,
    source ->> '$.kind' AS kind,
    source ->> '$.etag' AS etag,
    date_trunc('millisecond', answered_at) AS retrieved_at,
    CASE WHEN NOT is_tombstone THEN source -> '$.snippet' END AS snippet,
    try_cast(rtrim(snippet ->> '$.publishedAt', 'Z') AS TIMESTAMP) AS published_at,
    snippet ->> '$.title' AS title,
    snippet ->> '$.channelId' AS channel_id,
    CASE
        WHEN is_tombstone THEN 'Video unavailable. It has probably been removed by the user.'
    END AS note
FROM sources

-- What each worklist id's own answer says of it, which no grouping of requests may change.
WITH requests AS (SELECT video_id FROM {{primary_worklist}}),
records AS (SELECT *, id = requested_id AND NOT is_tombstone AS is_own FROM {{requested_records}})
SELECT
    video_id,
    CASE
        WHEN count(records.id) = 0 THEN 'unanswered'
        WHEN bool_or(is_own) THEN 'found'
        ELSE 'unavailable'
    END AS outcome,
    first(etag ORDER BY item_no) FILTER (is_own) AS etag,
    first(published_at ORDER BY item_no) FILTER (is_own) AS published_at,
    first(title ORDER BY item_no) FILTER (is_own) AS title,
    first(channel_id ORDER BY item_no) FILTER (is_own) AS channel_id
FROM requests
LEFT JOIN records ON requested_id = video_id
GROUP BY video_id

-- Part: what comes of the ids of an enclosing `requests`.
SELECT
    count(DISTINCT video_id) AS requested,
    count(*) FILTER (NOT is_tombstone) AS hits,
    count(*) FILTER (is_tombstone) AS tombstones,
    count(*) FILTER (id IS NULL) AS unanswered
FROM requests
LEFT JOIN {{requested_records}} ON requested_id = video_id

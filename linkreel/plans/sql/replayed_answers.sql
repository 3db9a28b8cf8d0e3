-- Part: what the recorded service answers to the ids of an enclosing `requests`.
SELECT
    requests.video_id,
    CASE WHEN response.video_id IS NULL THEN '{}' ELSE response.body END AS body,
    coalesce(response.answered_at, TIMESTAMP '2024-02-01 12:00:00') AS answered_at,
    coalesce(response.faults, []) AS faults
FROM requests
LEFT JOIN api_responses AS response ON response.video_id = requests.video_id

SELECT pending.video_id, response.video_id IS NOT NULL AS has_response, body, answered_at
FROM {{primary_worklist}} AS pending
LEFT JOIN api_responses AS response ON response.video_id = pending.video_id

SELECT video_id, strftime(max(answered_at) OVER (), '%Y-%m-%d') AS creation_date FROM api_responses

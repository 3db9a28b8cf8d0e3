SELECT video_id, strftime(answered_at, '%Y-%m-%d %H:%M:%S.%g') AS retrieved_text FROM api_responses

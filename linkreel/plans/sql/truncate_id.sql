SELECT post_id, watch_id, substr(watch_id, 1, 11) AS video_id
FROM {{parsed_post_links}}
WHERE is_watch

-- Part: one row per link in a post and rule that it meets. The id may be null.
WITH links AS {{parsed_post_links}}
SELECT source_table, post_id, user_id, posted_at, substr(watch_id, 1, 11) AS video_id
FROM links
WHERE is_watch
UNION ALL
SELECT source_table, post_id, user_id, posted_at, short_id
FROM links
WHERE is_short

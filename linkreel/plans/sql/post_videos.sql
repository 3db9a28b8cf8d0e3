-- Part: the mentions in posts that have an id.
SELECT * FROM {{post_mentions}} WHERE video_id IS NOT NULL

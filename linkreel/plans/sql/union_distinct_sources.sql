SELECT DISTINCT video_id FROM {{post_mentions}}

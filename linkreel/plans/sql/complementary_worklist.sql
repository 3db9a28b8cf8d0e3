SELECT video_id FROM {{post_videos}}
EXCEPT
SELECT id FROM {{stored_rows}}

SELECT count(*) AS video_count FROM {{primary_worklist}}

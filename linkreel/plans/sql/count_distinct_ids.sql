SELECT count(video_id) AS video_count FROM {{provenance_sums}}

SELECT * FROM {{provenance_sums}} WHERE video_id NOT IN (SELECT id FROM primary_snippets)

SELECT *
FROM {{provenance_sums}}
WHERE video_id IS NOT NULL
    AND video_id NOT IN (SELECT id FROM primary_snippets WHERE id IS NOT NULL)

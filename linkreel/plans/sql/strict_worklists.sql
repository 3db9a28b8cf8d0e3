SELECT 'first_run' AS job, video_id FROM {{provenance_sums}}
UNION ALL
SELECT 'primary', video_id FROM {{anti_join_seen}}
UNION ALL
SELECT 'complementary', video_id
FROM {{union_distinct_sources}}
WHERE video_id NOT IN (SELECT id FROM primary_snippets)
    AND video_id NOT IN (SELECT id FROM complementary_snippets)

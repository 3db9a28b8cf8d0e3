SELECT video_id
FROM {{union_distinct_sources}}
WHERE video_id NOT IN (SELECT id FROM primary_snippets WHERE id IS NOT NULL)
    AND video_id NOT IN (SELECT id FROM complementary_snippets WHERE id IS NOT NULL)

SELECT
    'primary' AS job,
    {{count_distinct_ids}} AS candidates,
    {{primary_backlog_count}} AS video_count
UNION ALL
SELECT
    'complementary',
    (SELECT count(*) FROM {{harvest_post_videos}}),
    {{complementary_backlog_count}}

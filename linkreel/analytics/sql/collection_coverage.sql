WITH mentions AS {{all_mentions}},
found AS (
    SELECT source_table, video_id FROM mentions UNION SELECT 'all', video_id FROM mentions
),
sources AS (
    SELECT unnest([
        'validated_links', 'related_videos', 'scraped_account_posts', 'scraped_search_posts',
        'api_account_posts', 'api_search_posts', 'all'
    ]) AS source_table
)
SELECT
    source_table,
    count(video_id) AS videos,
    count(video_id) FILTER (status = 'hit') AS hits,
    count(video_id) FILTER (status = 'tombstone') AS tombstones,
    count(video_id) FILTER (status IS NULL) AS pending,
    (hits + tombstones) / nullif(videos, 0) AS coverage
FROM sources
LEFT JOIN found USING (source_table)
LEFT JOIN {{current_records}} ON id = video_id
GROUP BY source_table

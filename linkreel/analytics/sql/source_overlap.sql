WITH found AS (
    SELECT list_sort(list(DISTINCT source_table)) AS names FROM {{all_mentions}} GROUP BY video_id
)
SELECT
    array_to_string(names, ',') AS sources,
    len(names)::INTEGER AS source_count,
    count(*) AS videos
FROM found
GROUP BY names

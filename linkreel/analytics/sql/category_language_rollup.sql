WITH videos AS (
    SELECT
        id,
        snippet.channelId AS channel_id,
        snippet.categoryId AS category_id,
        regexp_extract(
            lower(coalesce(snippet.defaultAudioLanguage, snippet.defaultLanguage)), '^[^-]*'
        ) AS language
    FROM {{current_records}}
    WHERE status = 'hit'
)
SELECT
    CASE grouping(category_id, language)
        WHEN 0 THEN 'category_language' WHEN 1 THEN 'category' ELSE 'total'
    END AS level,
    category_id,
    language,
    count(DISTINCT id) AS videos,
    count(DISTINCT channel_id) AS channels,
    count(link_id) AS shares
FROM videos
LEFT JOIN {{shares}} ON video_id = id
GROUP BY ROLLUP (category_id, language)

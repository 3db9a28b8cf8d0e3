WITH links AS {{parsed_links}},
recovered AS (
    SELECT
        link_id,
        substr(
            CASE
                WHEN lower(host) IN ('videos.example', 'www.videos.example', 'm.videos.example')
                THEN CASE
                    WHEN v_param IS NOT NULL THEN v_param
                    WHEN path LIKE '/embed/%' THEN substr(path, 8)
                    WHEN path LIKE '/shorts/%' THEN substr(path, 9)
                END
                WHEN lower(host) = 'vd.example' THEN substr(path, 2)
            END,
            1,
            11
        ) AS video_id
    FROM links
    WHERE watch_id IS NULL
)
SELECT
    video_id,
    count(DISTINCT link_id) AS links,
    NOT EXISTS (SELECT 1 FROM links WHERE watch_id = video_id)
        AND NOT EXISTS (SELECT 1 FROM primary_snippets WHERE id = video_id) AS is_new
FROM recovered
WHERE regexp_full_match(video_id, '[A-Za-z0-9_-]{11}')
GROUP BY video_id

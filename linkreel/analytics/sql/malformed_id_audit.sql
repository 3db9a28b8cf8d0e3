WITH pending AS (
    SELECT 'primary' AS job, video_id FROM {{primary_worklist}}
    UNION ALL
    SELECT 'complementary', video_id FROM {{complementary_worklist}}
),
malformed AS (
    SELECT
        *,
        CASE
            WHEN video_id = '' THEN 'empty'
            WHEN length(video_id) < 11 THEN 'too_short'
            WHEN length(video_id) > 11 THEN 'too_long'
            ELSE 'bad_character'
        END AS problem,
        nullif(regexp_extract(video_id, '^[A-Za-z0-9_-]{11}'), '') AS repaired_id
    FROM pending
    WHERE NOT regexp_full_match(video_id, '[A-Za-z0-9_-]{11}')
)
SELECT *, EXISTS (SELECT 1 FROM {{stored_rows}} WHERE id = repaired_id) AS repair_held
FROM malformed

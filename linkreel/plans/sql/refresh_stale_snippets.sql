WITH held AS {{current_snippets}},
requests AS (
    SELECT id AS video_id
    FROM held
    WHERE NOT is_tombstone AND (retrieved_at IS NULL OR retrieved_at < TIMESTAMP '2024-01-18')
),
renewed AS (
    SELECT *
    FROM {{requested_records}}
    WHERE id = requested_id
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY item_no) = 1
)
SELECT
    id,
    CASE WHEN id IN (SELECT * FROM requests) THEN 'unanswered' ELSE 'not_due' END AS outcome,
    etag, retrieved_at, is_tombstone, title
FROM held
WHERE id NOT IN (SELECT id FROM renewed)
UNION ALL
SELECT
    id,
    CASE
        WHEN renewed.is_tombstone THEN 'removed'
        WHEN renewed.etag IS NOT DISTINCT FROM held.etag THEN 'unchanged'
        ELSE 'changed'
    END,
    renewed.etag, renewed.retrieved_at, renewed.is_tombstone, renewed.title
FROM renewed
JOIN held USING (id)

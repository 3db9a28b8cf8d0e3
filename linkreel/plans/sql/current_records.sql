-- Part: the newest stored row of each id.
SELECT *, CASE WHEN snippet IS NULL THEN 'tombstone' ELSE 'hit' END AS status
FROM {{stored_rows}}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY retrieved_at DESC NULLS LAST, etag DESC NULLS LAST, store = 'primary' DESC
) = 1

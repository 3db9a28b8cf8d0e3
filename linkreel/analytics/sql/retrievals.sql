-- Part: one stored row per id and known time.
SELECT *
FROM {{stored_rows}}
WHERE id IS NOT NULL AND retrieved_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, retrieved_at ORDER BY etag DESC NULLS LAST) = 1

-- Part: every archived line with its JSON value, and its id if it is readable.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS document FROM archive_lines
)
SELECT
    *,
    document ->> '$.id' AS id,
    document ->> '$.etag' AS etag,
    try_cast(document ->> '$.retrieved_at' AS TIMESTAMP) AS retrieved_at,
    coalesce(json_type(document, '$.snippet'), 'NULL') = 'NULL' AS is_tombstone,
    document ->> '$.snippet.title' AS title
FROM parsed

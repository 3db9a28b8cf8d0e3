WITH answers AS (SELECT * FROM api_responses)
SELECT
    id,
    snippet ->> '$.publishedAt' AS sent_text,
    replace(regexp_replace(sent_text, 'Z+$', ''), 'T', ' ') AS stored_text
FROM {{answer_records}}
WHERE NOT is_tombstone

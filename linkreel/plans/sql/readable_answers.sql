-- Part: the rows of an enclosing `answers` with a readable body, with their items.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS envelope FROM answers
)
SELECT *, json_extract(envelope, '$.items[*]') AS items
FROM parsed
WHERE json_type(envelope) = 'OBJECT'
    AND coalesce(json_type(envelope, '$.items'), 'NULL') IN ('NULL', 'ARRAY')
    AND len([item FOR item IN items IF (item ->> '$.id') IS NULL]) = 0

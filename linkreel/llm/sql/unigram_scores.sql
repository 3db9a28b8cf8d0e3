WITH tokens AS (
    SELECT doc_id, unnest(list_append(words, ' end')) AS token FROM {{document_words}}
), counts AS (
    SELECT token, count(*) AS seen FROM tokens SEMI JOIN training_ids USING (doc_id) GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1::DOUBLE) / (train_tokens + 0.1 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, train_tokens

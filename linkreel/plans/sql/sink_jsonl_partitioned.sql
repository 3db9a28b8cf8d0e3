SELECT
    creation_date,
    id,
    etag,
    date_trunc('millisecond', retrieved_at) AS retrieved_at,
    snippet IS NULL AS is_tombstone,
    date_trunc('millisecond', snippet.publishedAt) AS published_at,
    snippet.title AS title,
    snippet.description AS description,
    len(snippet.tags)::INTEGER AS tag_count,
    snippet.thumbnails.maxres.width AS maxres_width
FROM {{stored_rows}}
WHERE id IS NOT NULL

WITH declared (prefix, names) AS (
    VALUES
        ('', ['kind', 'etag', 'id', 'retrieved_at', 'snippet']),
        ('snippet.', [
            'publishedAt', 'title', 'description', 'channelId', 'channelTitle', 'categoryId',
            'tags', 'liveBroadcastContent', 'defaultLanguage', 'defaultAudioLanguage',
            'localized', 'thumbnails'
        ]),
        ('snippet.localized.', ['title', 'description']),
        ('snippet.thumbnails.', ['default', 'medium', 'high', 'standard', 'maxres'])
    UNION ALL
    SELECT 'snippet.thumbnails.' || size || '.', ['url', 'width', 'height']
    FROM unnest(['default', 'medium', 'high', 'standard', 'maxres']) AS sizes (size)
),
members AS (
    SELECT creation_date, substr(node.path || '.', 3) AS prefix, node.key, node.type
    FROM (SELECT * FROM {{archive_documents}} WHERE id IS NOT NULL), json_tree(document) AS node
)
SELECT
    prefix || key AS member_path,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type)
    END AS json_type,
    count(*) AS line_count,
    min(creation_date) AS first_date,
    max(creation_date) AS last_date
FROM members
JOIN declared USING (prefix)
WHERE NOT list_contains(names, key)
GROUP BY ALL

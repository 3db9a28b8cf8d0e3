WITH RECURSIVE redirects AS (
    SELECT url AS source, arg_max(validated_url, link_id) AS target
    FROM validated_links
    WHERE validated_url IS NOT NULL
    GROUP BY url
    HAVING target <> source
),
posted AS (SELECT DISTINCT url FROM validated_links WHERE url IS NOT NULL),
walks (url, address, visited) AS (
    SELECT url, url, [url] FROM posted
    UNION ALL
    SELECT url, target, list_append(visited, target)
    FROM walks
    JOIN redirects ON source = address
    WHERE NOT list_contains(visited, target)
),
addressed AS (SELECT * FROM walks WHERE address NOT IN (SELECT source FROM redirects))
SELECT
    url,
    address AS final_url,
    (len(visited) - 1)::INTEGER AS hops,
    watch_id AS video_id,
    address IS NULL AS is_loop
FROM posted
LEFT JOIN {{parsed_addresses}} USING (url)

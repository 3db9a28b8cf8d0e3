SELECT
    host,
    CASE
        WHEN validated_url IS NULL THEN 'no_url'
        WHEN NOT is_valid THEN 'invalid'
        WHEN watch_id IS NOT NULL THEN 'watch_id'
        WHEN is_watch THEN 'watch_without_id'
        WHEN short_id IS NOT NULL THEN 'short_link'
        ELSE 'other'
    END AS outcome,
    count(DISTINCT link_id) AS links,
    count(DISTINCT validated_url) AS distinct_urls
FROM {{parsed_links}}
GROUP BY ALL

WITH sides AS (
    SELECT
        post_id,
        list_distinct(flatten(list(urls) FILTER (source_table LIKE 'scraped%'))) AS scraped,
        list_distinct(flatten(list(urls) FILTER (source_table LIKE 'api%'))) AS api
    FROM {{all_posts}}
    GROUP BY post_id
)
SELECT
    post_id,
    CASE
        WHEN api IS NULL THEN 'scraped_only'
        WHEN scraped IS NULL THEN 'api_only'
        WHEN list_sort(scraped) = list_sort(api) THEN 'same'
        ELSE 'different'
    END AS status,
    coalesce(len(list_intersect(scraped, api)), 0) AS shared_urls,
    coalesce(len(scraped), 0) - shared_urls AS scraped_only_urls,
    coalesce(len(api), 0) - shared_urls AS api_only_urls
FROM sides

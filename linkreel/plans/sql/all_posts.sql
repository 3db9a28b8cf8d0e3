-- Part: the four post tables with their links as a plain list.
SELECT 'scraped_account_posts' AS source_table, post_id, user_id, posted_at, urls
FROM scraped_account_posts
UNION ALL
SELECT 'scraped_search_posts', post_id, user_id, posted_at, urls
FROM scraped_search_posts
UNION ALL
SELECT 'api_account_posts', post_id, user_id, posted_at, [u.expanded_url FOR u IN entities.urls]
FROM api_account_posts
UNION ALL
SELECT 'api_search_posts', post_id, user_id, posted_at, [u.expanded_url FOR u IN entities.urls]
FROM api_search_posts

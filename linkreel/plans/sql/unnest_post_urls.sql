SELECT
    source_table, post_id, user_id, posted_at,
    generate_subscripts(urls, 1)::INTEGER AS url_no,
    unnest(urls) AS url
FROM {{all_posts}}

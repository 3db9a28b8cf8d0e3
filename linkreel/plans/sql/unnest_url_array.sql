SELECT post_id, url FROM {{unnest_post_urls}} WHERE source_table LIKE 'scraped%'

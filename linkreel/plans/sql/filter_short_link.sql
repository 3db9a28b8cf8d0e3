SELECT post_id, url FROM {{parsed_post_links}} WHERE is_short

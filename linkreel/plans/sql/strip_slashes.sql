SELECT post_id, url, replace(path, '/', '') AS bare_path FROM {{parsed_post_links}} WHERE is_short

SELECT link_id, validated_url FROM {{parsed_links}} WHERE is_watch

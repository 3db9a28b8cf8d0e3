SELECT link_id, url, validated_url, status_code, shared_at, creation_date FROM validated_links

SELECT link_id, path FROM {{parsed_links}}

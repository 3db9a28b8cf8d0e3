SELECT link_id, host FROM {{parsed_links}}

SELECT DISTINCT link_id, host, path, v_param, watch_id, short_id FROM {{parsed_links}}

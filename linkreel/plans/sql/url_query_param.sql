SELECT link_id, v_param FROM {{parsed_links}}

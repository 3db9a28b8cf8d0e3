SELECT * FROM {{union_all_sources}} WHERE post_stream = 1

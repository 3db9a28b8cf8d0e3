SELECT DISTINCT video_id FROM {{project_nested_field}}

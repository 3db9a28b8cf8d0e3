-- Part: each link with a watch id, once.
SELECT DISTINCT link_id, watch_id AS video_id, shared_at, creation_date
FROM {{parsed_links}}
WHERE watch_id IS NOT NULL

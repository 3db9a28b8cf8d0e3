SELECT video_id, sum(DISTINCT COLUMNS(* EXCLUDE (video_id)))::BIGINT
FROM {{union_all_sources}}
GROUP BY video_id

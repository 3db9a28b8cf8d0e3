WITH RECURSIVE directed AS {{related_edges}},
edges AS (SELECT source, target FROM directed UNION SELECT target, source FROM directed),
reached (video_id, origin) AS (
    SELECT source, source FROM edges GROUP BY source HAVING source < min(target)
    UNION
    SELECT target, origin FROM reached JOIN edges ON source = video_id WHERE origin < target
),
labelled AS (SELECT video_id, min(origin) AS component_id FROM reached GROUP BY video_id)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labelled

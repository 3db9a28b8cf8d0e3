WITH RECURSIVE edges AS {{related_edges}},
starts AS (SELECT DISTINCT video_id FROM {{shares}}),
reached (video_id, depth, nearest_shared_id) USING KEY (video_id) AS (
    SELECT video_id, 0, video_id FROM starts
    UNION ALL
    SELECT target, min(depth) + 1, min(nearest_shared_id)
    FROM reached
    JOIN edges ON source = video_id
    WHERE target NOT IN (SELECT video_id FROM recurring.reached)
    GROUP BY target
),
videos AS (
    SELECT video_id FROM starts UNION SELECT source FROM edges UNION SELECT target FROM edges
)
SELECT * FROM videos LEFT JOIN reached USING (video_id)

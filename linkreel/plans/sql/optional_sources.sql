WITH candidates AS (SELECT * FROM {{provenance_sums}} WHERE video_id IS NOT NULL),
pending AS {{primary_worklist}}
SELECT true AS has_store, true AS has_related, count(*) AS video_count FROM pending
UNION ALL
SELECT true, false, count(*) FROM pending WHERE post_stream = 1
UNION ALL
SELECT false, true, count(*) FROM candidates
UNION ALL
SELECT false, false, count(*) FROM candidates WHERE post_stream = 1

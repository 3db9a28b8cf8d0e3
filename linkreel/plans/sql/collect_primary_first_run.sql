WITH requests AS (SELECT DISTINCT video_id FROM {{shares}})
SELECT * FROM {{appended_records}}

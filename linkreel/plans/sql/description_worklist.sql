WITH pieces AS (
    SELECT id, unnest(regexp_split_to_array(snippet.description, '[ \t\r\n]')) AS address
    FROM {{current_records}}
),
addressed AS (SELECT * FROM pieces WHERE address LIKE 'http://%' OR address LIKE 'https://%'),
referred AS (
    SELECT id, unnest([substr(watch_id, 1, 11), short_id]) AS video_id FROM {{parsed_addresses}}
)
SELECT video_id, count(DISTINCT id) AS referrers, min(id) AS first_referrer
FROM referred
WHERE video_id IS NOT NULL
    AND video_id NOT IN (SELECT id FROM {{current_records}})
GROUP BY video_id

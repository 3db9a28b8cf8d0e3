WITH requests AS {{primary_worklist}},
records AS {{requested_records}}
SELECT
    video_id,
    CASE WHEN count(id) = 0 THEN 'unreadable' ELSE 'other_id' END AS reason,
    count(id)::INTEGER AS returned_items,
    max(id) FILTER (item_no = 0) AS first_returned_id
FROM requests
LEFT JOIN records ON requested_id = video_id
WHERE video_id NOT IN (SELECT id FROM records)
GROUP BY video_id

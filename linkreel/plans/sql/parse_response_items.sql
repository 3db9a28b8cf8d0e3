WITH answers AS (SELECT * FROM api_responses)
SELECT
    video_id,
    readable.items IS NOT NULL AS is_readable,
    coalesce(len(readable.items), 0)::INTEGER AS item_count
FROM answers
LEFT JOIN {{readable_answers}} AS readable USING (video_id)

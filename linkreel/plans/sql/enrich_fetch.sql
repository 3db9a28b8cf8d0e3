WITH requests AS {{complementary_worklist}}
SELECT video_id, body, answered_at FROM {{replayed_answers}}

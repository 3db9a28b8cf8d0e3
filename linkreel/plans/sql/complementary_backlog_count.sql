SELECT count(*) AS video_count FROM {{complementary_worklist}}

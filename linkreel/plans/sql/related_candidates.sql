SELECT * REPLACE (0::BIGINT AS post_stream) FROM {{primary_worklist}} WHERE related_video = 1

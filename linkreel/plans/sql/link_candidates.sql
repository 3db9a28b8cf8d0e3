SELECT * REPLACE (0::BIGINT AS related_video) FROM {{primary_worklist}} WHERE post_stream = 1

SELECT origin_video_id, id.videoId AS video_id FROM related_videos

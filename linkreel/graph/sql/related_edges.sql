-- Part: the distinct edges of the related-video graph.
SELECT DISTINCT origin_video_id AS source, id.videoId AS target
FROM related_videos
WHERE origin_video_id <> id.videoId

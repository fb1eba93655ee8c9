SELECT video_id, video_title, channel_id, channel_text, channel_title, duration, stats_comments, stats_dislikes,
       stats_favorite, stats_likes, stats_views, topics, topics_relevant, ts_video_published, video_category_id,
       video_language, video_seconds, video_tags, video_text
FROM videos

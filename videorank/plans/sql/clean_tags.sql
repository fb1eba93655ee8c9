SELECT video_id, ts_data_update, video_tags, translate(video_tags, '[]', '  ') AS video_tags_clean FROM videos

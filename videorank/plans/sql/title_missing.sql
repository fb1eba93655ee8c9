SELECT video_id, ts_data_update, video_title, coalesce(video_title, '') = '' AS title_missing FROM videos

SELECT video_id, ts_data_update, ts_video_published,
       strftime(ts_video_published AT TIME ZONE 'UTC', '%Y-%m-%d') AS published_date
FROM videos

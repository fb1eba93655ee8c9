SELECT video_id, ts_data_update, ts_video_published,
       CAST(DATE '2016-12-27' - CAST(ts_video_published AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS age_days
FROM videos

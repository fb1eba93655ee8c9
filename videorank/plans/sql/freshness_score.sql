WITH a AS (SELECT video_id, ts_data_update,
                  CAST(DATE '2016-12-27' - CAST(ts_video_published AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS age_days
           FROM videos)
SELECT video_id, ts_data_update, age_days, CAST(200 - age_days // 3 AS BIGINT) AS freshness FROM a

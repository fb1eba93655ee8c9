WITH a AS (SELECT video_id, ts_data_update,
                  CAST(DATE '2016-12-27' - CAST(ts_video_published AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS age_days
           FROM videos)
SELECT video_id, ts_data_update, age_days,
       CASE WHEN age_days <= 7 THEN 'up1month up2weeks up1week' WHEN age_days <= 14 THEN 'up1month up2weeks'
            WHEN age_days <= 30 THEN 'up1month' END AS recency_tags
FROM a

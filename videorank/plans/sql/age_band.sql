WITH a AS (SELECT video_id, ts_data_update,
                  CAST(DATE '2016-12-27' - CAST(ts_video_published AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS age_days
           FROM videos)
SELECT video_id, ts_data_update, age_days,
       CASE WHEN age_days <= 365 THEN 'up1year up3years' WHEN age_days <= 730 THEN 'up2years up3years'
            WHEN age_days <= 1095 THEN 'up3years' WHEN age_days IS NOT NULL THEN 'over3years' END AS age_band
FROM a

WITH {latest},
keyed AS (
  SELECT coalesce(lower(trim(video_language, ' ')), '') AS language, coalesce(trim(video_category_id, ' '), '') AS category,
         CASE WHEN age IS NULL THEN '' WHEN age <= 365 THEN 'up1year up3years' WHEN age <= 730 THEN 'up2years up3years'
              WHEN age <= 1095 THEN 'up3years' ELSE 'over3years' END AS age_band, channel_id, stats_views
  FROM (SELECT *, DATE '2016-12-27' - CAST(ts_video_published AT TIME ZONE 'UTC' AS DATE) AS age FROM latest))
SELECT language, category, age_band, count(*) AS videos, count(DISTINCT channel_id) AS channels, CAST(coalesce(sum(stats_views), 0) AS BIGINT) AS views
FROM keyed GROUP BY CUBE (language, category, age_band) HAVING count(*) > 0

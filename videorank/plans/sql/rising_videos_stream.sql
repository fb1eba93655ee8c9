WITH days AS (
  SELECT video_id, CAST(ts_stats_update AT TIME ZONE 'UTC' AS DATE) AS day, max(ts_stats_update) AS measured,
         arg_max(stats_views, (ts_stats_update, update_id)) AS views
  FROM stat_updates WHERE stats_views >= 0 GROUP BY ALL),
compared AS (
  SELECT day, video_id, views - lag(views) OVER w AS gained, epoch_us(measured) - epoch_us(lag(measured) OVER w) AS micros
  FROM days WINDOW w AS (PARTITION BY video_id ORDER BY day)),
rated AS (
  SELECT day, video_id, gained, CAST(CAST(gained AS HUGEINT) * 3600000000 // micros AS BIGINT) AS views_per_hour
  FROM compared WHERE gained > 0)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY views_per_hour DESC, video_id) AS INTEGER) AS position, video_id, gained, views_per_hour
FROM rated WHERE views_per_hour >= 1 QUALIFY position <= 100

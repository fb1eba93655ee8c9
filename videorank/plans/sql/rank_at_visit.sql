WITH {latest},
visits AS (SELECT DISTINCT visit_id, domain_id, video_id, ts_visit FROM web_visits WHERE video_id IS NOT NULL),
known AS (
  SELECT visit_id,
         arg_max(stats_views, (ts_stats_update, update_id)) FILTER (stats_views >= 0) AS views,
         arg_max(stats_likes, (ts_stats_update, update_id)) FILTER (stats_likes >= 0) AS likes,
         arg_max(stats_dislikes, (ts_stats_update, update_id)) FILTER (stats_dislikes >= 0) AS dislikes
  FROM visits JOIN stat_updates u USING (video_id) WHERE u.ts_stats_update < ts_visit GROUP BY visit_id),
judged AS (
  SELECT v.*, l.video_id IS NOT NULL AS present, views, likes, dislikes,
         CAST(ts_visit AT TIME ZONE 'UTC' AS DATE) - CAST(ts_video_published AT TIME ZONE 'UTC' AS DATE) AS age,
         CASE WHEN coalesce(video_title, '') = '' THEN 'no_title' WHEN ts_video_published IS NULL THEN 'bad_date'
              WHEN views IS NULL OR views > 2147483647 THEN 'bad_views' WHEN likes IS NULL OR likes > 2147483647 THEN 'bad_likes'
              WHEN dislikes IS NULL OR dislikes > 2147483647 THEN 'bad_dislikes' ELSE 'ok' END AS status
  FROM visits v LEFT JOIN latest l USING (video_id) LEFT JOIN known USING (visit_id))
SELECT visit_id, domain_id, video_id, ts_visit, CASE WHEN present THEN status END AS rank_status,
       CAST(CASE WHEN NOT present THEN NULL WHEN status = 'ok' THEN 200 - age // 3 + views // 1000 + likes // 200 - dislikes // 100 ELSE 0 END AS BIGINT) AS absolute_rank
FROM judged

WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY ts_stats_update DESC, update_id DESC) AS rn,
         count(DISTINCT update_id) OVER (PARTITION BY video_id) AS snapshots
  FROM stat_updates)
SELECT video_id, update_id, ts_stats_update, stats_views, stats_likes, stats_dislikes, stats_comments, stats_favorite,
       CAST(snapshots AS BIGINT) AS snapshots
FROM ranked WHERE rn = 1

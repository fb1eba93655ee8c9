-- The latest video rows with the stats feed applied (DuckDB).
latest AS (SELECT DISTINCT ON (video_id) * FROM videos ORDER BY video_id, ts_data_update DESC),
winner AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY ts_stats_update DESC, update_id DESC) AS rn
                 FROM stat_updates) WHERE rn = 1),
joined AS (
  SELECT l.*,
         w.ts_stats_update AS w_ts, w.stats_views AS w_views, w.stats_likes AS w_likes,
         w.stats_dislikes AS w_dislikes, w.stats_comments AS w_comments, w.stats_favorite AS w_favorite,
         coalesce(w.video_id IS NOT NULL AND (l.ts_stats_update IS NULL OR l.ts_stats_update < w.ts_stats_update), false) AS updated
  FROM latest l LEFT JOIN winner w ON w.video_id = l.video_id),
merged AS (
  SELECT * EXCLUDE (w_ts, w_views, w_likes, w_dislikes, w_comments, w_favorite) REPLACE (
           CASE WHEN updated THEN w_ts ELSE ts_stats_update END AS ts_stats_update,
           CASE WHEN updated THEN coalesce(w_views, stats_views) ELSE stats_views END AS stats_views,
           CASE WHEN updated THEN coalesce(w_likes, stats_likes) ELSE stats_likes END AS stats_likes,
           CASE WHEN updated THEN coalesce(w_dislikes, stats_dislikes) ELSE stats_dislikes END AS stats_dislikes,
           CASE WHEN updated THEN coalesce(w_comments, stats_comments) ELSE stats_comments END AS stats_comments,
           CASE WHEN updated THEN coalesce(w_favorite, stats_favorite) ELSE stats_favorite END AS stats_favorite)
  FROM joined)

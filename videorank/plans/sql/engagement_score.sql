SELECT video_id, ts_data_update, stats_views, stats_likes, stats_dislikes,
       CAST(stats_views // 1000 + stats_likes // 200 - stats_dislikes // 100 AS BIGINT) AS engagement
FROM videos

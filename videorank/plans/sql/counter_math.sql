SELECT video_id, ts_data_update,
       CASE WHEN stats_views IS NULL THEN NULL WHEN stats_views = 0 THEN '-Infinity'::DOUBLE
            WHEN stats_views < 0 THEN 'NaN'::DOUBLE ELSE log2(stats_views) END AS views_log2,
       CASE WHEN stats_views IS NULL THEN NULL WHEN stats_views >= 0 AND round(sqrt(stats_views))::BIGINT * round(sqrt(stats_views))::BIGINT = stats_views
            THEN round(sqrt(stats_views))::BIGINT ELSE 0 END AS views_root,
       CASE WHEN stats_likes IS NULL THEN NULL WHEN stats_likes = 0 THEN '-Infinity'::DOUBLE
            WHEN stats_likes < 0 THEN 'NaN'::DOUBLE ELSE log2(stats_likes) END AS likes_log2,
       CASE WHEN stats_likes IS NULL THEN NULL WHEN stats_likes >= 0 AND round(sqrt(stats_likes))::BIGINT * round(sqrt(stats_likes))::BIGINT = stats_likes
            THEN round(sqrt(stats_likes))::BIGINT ELSE 0 END AS likes_root,
       CASE WHEN stats_dislikes IS NULL THEN NULL WHEN stats_dislikes = 0 THEN '-Infinity'::DOUBLE
            WHEN stats_dislikes < 0 THEN 'NaN'::DOUBLE ELSE log2(stats_dislikes) END AS dislikes_log2,
       CASE WHEN stats_dislikes IS NULL THEN NULL WHEN stats_dislikes >= 0 AND round(sqrt(stats_dislikes))::BIGINT * round(sqrt(stats_dislikes))::BIGINT = stats_dislikes
            THEN round(sqrt(stats_dislikes))::BIGINT ELSE 0 END AS dislikes_root
FROM videos

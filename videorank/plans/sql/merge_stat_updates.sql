WITH {merged}
SELECT video_id, ts_stats_update, stats_views, stats_likes, stats_dislikes, stats_comments, stats_favorite, updated FROM merged

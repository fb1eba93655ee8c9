WITH c AS (
  SELECT video_id, ts_data_update,
         list_filter([
           CASE WHEN coalesce(video_title, '') = '' THEN 'no_title' END,
           CASE WHEN ts_video_published IS NULL THEN 'bad_date' END,
           CASE WHEN stats_views IS NULL OR stats_views NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_views' END,
           CASE WHEN stats_likes IS NULL OR stats_likes NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_likes' END,
           CASE WHEN stats_dislikes IS NULL OR stats_dislikes NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_dislikes' END
         ], lambda x: x IS NOT NULL) AS problems
  FROM videos)
SELECT video_id, ts_data_update, problems, len(problems) = 0 AS valid FROM c

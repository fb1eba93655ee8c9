WITH {latest}, {ranked:latest},
s AS (SELECT video_category_id, CAST(count(*) AS BIGINT) AS videos,
             CAST(count(*) FILTER (WHERE rank_status = 'ok') AS BIGINT) AS ok_videos,
             avg(absolute_rank) FILTER (WHERE rank_status = 'ok') AS mean_absolute_rank
      FROM ranked_tagged GROUP BY video_category_id)
SELECT s.video_category_id, c.category_title, s.videos, s.ok_videos, s.mean_absolute_rank
FROM s LEFT JOIN video_categories c ON c.category_id = s.video_category_id

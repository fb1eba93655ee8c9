WITH {latest}, {ranked:latest},
s AS (SELECT channel_id, CAST(count(*) AS BIGINT) AS videos,
             CAST(count(*) FILTER (WHERE rank_status = 'ok') AS BIGINT) AS ok_videos,
             avg(absolute_rank) FILTER (WHERE rank_status = 'ok') AS mean_absolute_rank,
             max(absolute_rank) FILTER (WHERE rank_status = 'ok') AS max_absolute_rank
      FROM ranked_tagged GROUP BY channel_id)
SELECT s.channel_id, c.channel_title, s.videos, s.ok_videos, s.mean_absolute_rank, s.max_absolute_rank
FROM s LEFT JOIN channels c ON c.channel_id = s.channel_id

WITH {latest}, {ranked:latest}
SELECT CAST(row_number() OVER (ORDER BY absolute_rank DESC, video_id ASC) AS INTEGER) AS position,
       video_id, video_title, absolute_rank, age_days
FROM ranked_tagged WHERE rank_status = 'ok'
ORDER BY absolute_rank DESC, video_id ASC LIMIT 100

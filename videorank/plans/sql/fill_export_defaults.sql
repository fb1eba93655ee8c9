SELECT video_id, ts_data_update,
       coalesce(video_id, 'null') AS out_video_id,
       coalesce(video_title, 'abc') AS out_video_title,
       coalesce(regexp_replace(video_text, '\r\n|\.{3}|[<>()/"=\\\-\p{C}\x{2028}\x{2029}]', ' ', 'g'), 'null') AS out_video_text,
       coalesce(translate(video_tags, '[]', '  '), 'null') AS out_video_tags,
       coalesce(CAST(stats_likes AS VARCHAR), '0') AS out_stats_likes,
       coalesce(CAST(stats_dislikes AS VARCHAR), '0') AS out_stats_dislikes,
       coalesce(CAST(stats_views AS VARCHAR), '0') AS out_stats_views,
       coalesce(CAST(video_seconds AS VARCHAR), '0') AS out_video_seconds,
       coalesce(strftime(ts_video_published AT TIME ZONE 'UTC', '%Y-%m-%d'), '2000-01-01') AS out_ts_video_published
FROM videos

-- Shared record rendering over ranked_tagged (DuckDB).
rendered AS (
  SELECT *,
         'video_id=' || coalesce(video_id, 'null')
         || chr(10) || 'video_title=' || coalesce(video_title, 'abc')
         || chr(10) || 'video_text=' || coalesce(regexp_replace(video_text,
              '\r\n|\.{3}|[<>()/"=\\\-\p{C}\x{2028}\x{2029}]', ' ', 'g'), 'null')
         || chr(10) || 'video_tags=' || coalesce(translate(video_tags, '[]', '  '), 'null')
         || chr(10) || 'stats_likes=' || coalesce(CAST(stats_likes AS VARCHAR), '0')
         || chr(10) || 'stats_dislikes=' || coalesce(CAST(stats_dislikes AS VARCHAR), '0')
         || chr(10) || 'stats_views=' || coalesce(CAST(stats_views AS VARCHAR), '0')
         || chr(10) || 'video_seconds=' || coalesce(CAST(video_seconds AS VARCHAR), '0')
         || chr(10) || 'ts_video_published=' || coalesce(strftime(ts_video_published AT TIME ZONE 'UTC', '%Y-%m-%d'), '2000-01-01')
         || chr(10) || 'hashtags=' || hashtags AS record
  FROM ranked_tagged
),
routed AS (
  SELECT *,
         CAST(CASE WHEN TRY_CAST(substr(regexp_extract(record, 'hashtags=(\w+) \w+ \w+', 1), 6) AS INTEGER) BETWEEN 0 AND 200
                   THEN TRY_CAST(substr(regexp_extract(record, 'hashtags=(\w+) \w+ \w+', 1), 6) AS INTEGER)
                   ELSE 0 END AS INTEGER) AS shard
  FROM rendered
)

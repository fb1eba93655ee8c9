WITH f AS (
  SELECT video_id, ts_data_update, video_title,
         'video_id=' || coalesce(video_id, 'null') || chr(10) || 'video_title=' || coalesce(video_title, 'abc')
         || chr(10) || 'video_tags=' || coalesce(translate(video_tags, '[]', '  '), 'null') AS framed
  FROM videos)
SELECT video_id, ts_data_update, video_title,
       CAST(CASE WHEN TRY_CAST(substr(regexp_extract(framed, 'hashtags=(\w+) \w+ \w+', 1), 6) AS INTEGER) BETWEEN 0 AND 200
                 THEN TRY_CAST(substr(regexp_extract(framed, 'hashtags=(\w+) \w+ \w+', 1), 6) AS INTEGER) ELSE 0 END AS INTEGER) AS planted_shard
FROM f WHERE regexp_matches(framed, 'hashtags=\w+ \w+ \w+')

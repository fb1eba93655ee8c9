WITH {latest},
usable AS (
  SELECT video_id, ts_stats_update AS measured, update_id, unnest(['v', 'l', 'd']) AS counter,
         unnest([stats_views, stats_likes, stats_dislikes]) AS value
  FROM stat_updates WHERE ts_stats_update < TIMESTAMPTZ '2016-12-27 00:00:00+00'
),
known AS (
  SELECT video_id,
         arg_max(value, struct_pack(measured, update_id)) FILTER (counter = 'v') AS now,
         arg_max(value, struct_pack(measured, update_id)) FILTER (counter = 'v' AND measured < TIMESTAMPTZ '2016-12-20 00:00:00+00') AS views,
         arg_max(value, struct_pack(measured, update_id)) FILTER (counter = 'l' AND measured < TIMESTAMPTZ '2016-12-20 00:00:00+00') AS likes,
         arg_max(value, struct_pack(measured, update_id)) FILTER (counter = 'd' AND measured < TIMESTAMPTZ '2016-12-20 00:00:00+00') AS dislikes
  FROM usable WHERE value >= 0 GROUP BY video_id
),
aged AS (
  SELECT k.*, DATE '2016-12-20' - CAST(ts_video_published AT TIME ZONE 'UTC' AS DATE) AS age
  FROM known k JOIN latest USING (video_id)
  WHERE video_title <> '' AND ts_video_published < TIMESTAMPTZ '2016-12-20 00:00:00+00' AND greatest(views, likes, dislikes) < 2147483648
    AND views IS NOT NULL AND likes IS NOT NULL AND dislikes IS NOT NULL
),
ranked AS (
  SELECT now - views AS gained, 200 - age // 3 + views // 1000 + likes // 200 - dislikes // 100 AS score,
         unnest(['all', concat_ws(' ',
           CASE WHEN age <= 365 THEN 'up1year up3years' WHEN age <= 730 THEN 'up2years up3years' WHEN age <= 1095 THEN 'up3years' ELSE 'over3years' END,
           CASE WHEN age <= 7 THEN 'up1month up2weeks up1week' WHEN age <= 14 THEN 'up1month up2weeks' WHEN age <= 30 THEN 'up1month' END)]) AS age_tags
  FROM aged
),
placed AS (
  SELECT age_tags, score, gained,
         rank() OVER (PARTITION BY age_tags ORDER BY score) + count(*) OVER (PARTITION BY age_tags, score) / 2 AS x,
         rank() OVER (PARTITION BY age_tags ORDER BY gained) + count(*) OVER (PARTITION BY age_tags, gained) / 2 AS y
  FROM ranked
)
SELECT age_tags, count(*) AS videos,
       CASE WHEN min(score) < max(score) AND min(gained) < max(gained) THEN round(corr(x, y), 6) END AS agreement
FROM placed GROUP BY age_tags

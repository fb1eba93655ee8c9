-- Shared ranking steps over the video table, as of 2016-12-27 with seed 0 (DuckDB).
ranked_base AS (
  SELECT v.*,
         CASE WHEN coalesce(video_title, '') = '' THEN 'no_title'
              WHEN ts_video_published IS NULL THEN 'bad_date'
              WHEN stats_views IS NULL OR stats_views NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_views'
              WHEN stats_likes IS NULL OR stats_likes NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_likes'
              WHEN stats_dislikes IS NULL OR stats_dislikes NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_dislikes'
              ELSE 'ok' END AS rank_status,
         CAST(DATE '2016-12-27' - CAST(ts_video_published AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS age
  FROM {source} v
),
ranked_scored AS (
  SELECT *,
         CAST(CASE WHEN rank_status IN ('no_title', 'bad_date') THEN 0 ELSE age END AS INTEGER) AS age_days,
         CAST(CASE rank_status
              WHEN 'no_title' THEN NULL
              WHEN 'bad_date' THEN 0
              WHEN 'bad_views' THEN 200 - age // 3
              WHEN 'bad_likes' THEN 200 - age // 3 + stats_views // 1000
              WHEN 'bad_dislikes' THEN 200 - age // 3 + stats_views // 1000 + stats_likes // 200
              ELSE 200 - age // 3 + stats_views // 1000 + stats_likes // 200 - stats_dislikes // 100 END AS BIGINT) AS score,
         CASE WHEN rank_status <> 'ok' THEN 'over3years'
              ELSE concat_ws(' ',
                   CASE WHEN age <= 365 THEN 'up1year up3years' WHEN age <= 730 THEN 'up2years up3years'
                        WHEN age <= 1095 THEN 'up3years' ELSE 'over3years' END,
                   CASE WHEN age <= 7 THEN 'up1month up2weeks up1week' WHEN age <= 14 THEN 'up1month up2weeks'
                        WHEN age <= 30 THEN 'up1month' END) END AS age_tags,
         CAST(('0x' || substr(md5('0:' || coalesce(video_id, '')), 1, 8))::BIGINT % 10 AS INTEGER) AS draw
  FROM ranked_base
),
ranked AS (
  SELECT *,
         CAST(CASE WHEN rank_status = 'ok' THEN score ELSE 0 END AS BIGINT) AS absolute_rank,
         CAST(CASE WHEN rank_status = 'no_title' THEN 0
                   WHEN score < 10 THEN draw
                   WHEN score > 199 THEN 191 + draw
                   ELSE score END AS INTEGER) AS xrank
  FROM ranked_scored
),
ranked_tagged AS (
  SELECT *,
         'xrank' || CAST(xrank AS VARCHAR) || ' ' || age_tags || ' days' || CAST(age_days AS VARCHAR)
           || ' absolute' || CAST(absolute_rank AS VARCHAR) AS hashtags
  FROM ranked
)

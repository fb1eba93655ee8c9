WITH {latest},
a AS (SELECT channel_id, CAST(DATE '2016-12-27' - CAST(ts_video_published AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS age FROM latest)
SELECT channel_id, CAST(count(*) AS BIGINT) AS videos,
       CAST(count(*) FILTER (WHERE age <= 365) AS BIGINT) AS up1year,
       CAST(count(*) FILTER (WHERE age > 365 AND age <= 730) AS BIGINT) AS up2years,
       CAST(count(*) FILTER (WHERE age > 730 AND age <= 1095) AS BIGINT) AS up3years,
       CAST(count(*) FILTER (WHERE age > 1095) AS BIGINT) AS over3years,
       CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS no_date,
       CAST(count(*) FILTER (WHERE age <= 365) AS DOUBLE) / count(*) AS fresh_share
FROM a GROUP BY channel_id

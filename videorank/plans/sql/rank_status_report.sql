WITH {ranked},
statuses AS (SELECT * FROM (VALUES ('ok'), ('no_title'), ('bad_date'), ('bad_views'), ('bad_likes'), ('bad_dislikes')) t(rank_status)),
counts AS (SELECT rank_status, count(*) AS rows, count(DISTINCT video_id) AS videos FROM ranked_tagged GROUP BY rank_status)
SELECT s.rank_status, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows, CAST(coalesce(c.videos, 0) AS BIGINT) AS videos
FROM statuses s LEFT JOIN counts c USING (rank_status)

WITH {latest}, {ranked:latest},
words AS (
  SELECT video_id, absolute_rank, place, lower(unnest(regexp_extract_all(text, '[\p{L}\p{N}][\p{L}\p{N}\p{M}]*'))) AS term
  FROM (SELECT video_id, absolute_rank, 'title' AS place, video_title AS text FROM ranked_tagged
        UNION ALL SELECT video_id, absolute_rank, 'tags', video_tags FROM ranked_tagged
        UNION ALL SELECT video_id, absolute_rank, 'text', video_text FROM ranked_tagged)),
counted AS (
  SELECT term, video_id, count(*) FILTER (place = 'title') AS in_title, count(*) FILTER (place = 'tags') AS in_tags,
         count(*) FILTER (place = 'text') AS in_text, any_value(absolute_rank) AS absolute_rank
  FROM words GROUP BY term, video_id)
SELECT term, video_id, in_title, in_tags, in_text, count(*) OVER (PARTITION BY term) AS term_videos, absolute_rank FROM counted

WITH {latest}, {ranked:latest},
terms AS (
  SELECT DISTINCT video_id, lower(unnest(regexp_extract_all(concat_ws(' - ', video_title, video_tags, video_text), '[\p{L}\p{N}][\p{L}\p{N}\p{M}]*'))) AS term
  FROM ranked_tagged),
asked AS (
  SELECT DISTINCT query, lower(unnest(regexp_extract_all(query, '[\p{L}\p{N}][\p{L}\p{N}\p{M}]*'))) AS term
  FROM (VALUES ('soju pori noli'), ('Taxejuli, HETOLOPE!'), ('café ma')) v(query)),
needed AS (SELECT query, count(*) AS terms FROM asked GROUP BY query),
matches AS (
  SELECT query, video_id FROM asked JOIN terms USING (term) JOIN needed USING (query)
  GROUP BY query, video_id, needed.terms HAVING count(*) = needed.terms)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY absolute_rank DESC, video_id) AS INTEGER) AS position,
       video_id, video_title, absolute_rank
FROM matches JOIN ranked_tagged USING (video_id)
QUALIFY position <= 10

WITH {latest}, {ranked:latest},
topics AS (
  SELECT DISTINCT video_id, absolute_rank, trim(t, ' ') AS topic
  FROM ranked_tagged, unnest(string_split(topics, ',')) AS u(t) WHERE trim(t, ' ') <> ''),
pairs AS (
  SELECT a.video_id, b.video_id AS related_id, count(*) AS shared_topics, any_value(b.absolute_rank) AS absolute_rank
  FROM topics a JOIN topics b ON a.topic = b.topic AND a.video_id <> b.video_id GROUP BY a.video_id, b.video_id),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY shared_topics DESC, absolute_rank DESC, related_id) AS place FROM pairs)
SELECT video_id, CAST(place AS INTEGER) AS position, related_id, shared_topics, absolute_rank FROM placed WHERE place <= 10

WITH {latest},
parts AS (SELECT video_id, trim(unnest(string_split(translate(video_tags, '[]', '  '), ',')), ' ') AS part FROM latest),
tags AS (
  SELECT DISTINCT video_id, lower(CASE WHEN length(part) > 1 AND part[1] = '''' AND part[-1] = '''' THEN part[2:-2] ELSE part END) AS tag FROM parts),
held AS (SELECT * FROM tags WHERE tag <> ''),
counts AS (SELECT tag, count(*) AS n FROM held GROUP BY tag),
total AS (SELECT count(DISTINCT video_id) AS videos FROM held),
pairs AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos FROM held a JOIN held b ON a.video_id = b.video_id AND a.tag < b.tag
  GROUP BY a.tag, b.tag HAVING count(*) >= 5)
SELECT tag_a, tag_b, p.videos, a.n AS videos_a, b.n AS videos_b, p.videos * CAST(t.videos AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN counts a ON a.tag = tag_a JOIN counts b ON b.tag = tag_b CROSS JOIN total t
WHERE p.videos * t.videos > a.n * b.n

WITH {ranked}
SELECT age_tags, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE rank_status = 'ok') AS BIGINT) AS ok_rows
FROM ranked_tagged GROUP BY age_tags

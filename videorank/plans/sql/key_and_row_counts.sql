SELECT 'videos' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT video_id) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT video_id FROM videos WHERE video_id IS NOT NULL GROUP BY video_id HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM videos)) AS BIGINT) AS distinct_rows
FROM videos
UNION ALL
SELECT 'stat_updates' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT update_id) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT update_id FROM stat_updates WHERE update_id IS NOT NULL GROUP BY update_id HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM stat_updates)) AS BIGINT) AS distinct_rows
FROM stat_updates
UNION ALL
SELECT 'channels' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT channel_id) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT channel_id FROM channels WHERE channel_id IS NOT NULL GROUP BY channel_id HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM channels)) AS BIGINT) AS distinct_rows
FROM channels
UNION ALL
SELECT 'video_categories' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT category_id) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT category_id FROM video_categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM video_categories)) AS BIGINT) AS distinct_rows
FROM video_categories
UNION ALL
SELECT 'web_domains' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT domain_id) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT domain_id FROM web_domains WHERE domain_id IS NOT NULL GROUP BY domain_id HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM web_domains)) AS BIGINT) AS distinct_rows
FROM web_domains
UNION ALL
SELECT 'web_visits' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT visit_id) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT visit_id FROM web_visits WHERE visit_id IS NOT NULL GROUP BY visit_id HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM web_visits)) AS BIGINT) AS distinct_rows
FROM web_visits
UNION ALL
SELECT 'web_links' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT link_id) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT link_id FROM web_links WHERE link_id IS NOT NULL GROUP BY link_id HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM web_links)) AS BIGINT) AS distinct_rows
FROM web_links

SELECT 'videos' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM videos
UNION ALL SELECT 'stat_updates', count(*) FROM stat_updates
UNION ALL SELECT 'channels', count(*) FROM channels
UNION ALL SELECT 'video_categories', count(*) FROM video_categories
UNION ALL SELECT 'web_domains', count(*) FROM web_domains
UNION ALL SELECT 'web_visits', count(*) FROM web_visits
UNION ALL SELECT 'web_links', count(*) FROM web_links

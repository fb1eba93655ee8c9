SELECT 'videos' AS table_name, column_name, CAST((SELECT count(*) FROM videos) - nonnull AS BIGINT) AS nulls,
       CAST((SELECT count(*) FROM videos) AS BIGINT) AS rows
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM videos) ON COLUMNS(*) INTO NAME column_name VALUE nonnull)
UNION ALL
SELECT 'stat_updates' AS table_name, column_name, CAST((SELECT count(*) FROM stat_updates) - nonnull AS BIGINT) AS nulls,
       CAST((SELECT count(*) FROM stat_updates) AS BIGINT) AS rows
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM stat_updates) ON COLUMNS(*) INTO NAME column_name VALUE nonnull)
UNION ALL
SELECT 'channels' AS table_name, column_name, CAST((SELECT count(*) FROM channels) - nonnull AS BIGINT) AS nulls,
       CAST((SELECT count(*) FROM channels) AS BIGINT) AS rows
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM channels) ON COLUMNS(*) INTO NAME column_name VALUE nonnull)
UNION ALL
SELECT 'video_categories' AS table_name, column_name, CAST((SELECT count(*) FROM video_categories) - nonnull AS BIGINT) AS nulls,
       CAST((SELECT count(*) FROM video_categories) AS BIGINT) AS rows
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM video_categories) ON COLUMNS(*) INTO NAME column_name VALUE nonnull)
UNION ALL
SELECT 'web_domains' AS table_name, column_name, CAST((SELECT count(*) FROM web_domains) - nonnull AS BIGINT) AS nulls,
       CAST((SELECT count(*) FROM web_domains) AS BIGINT) AS rows
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM web_domains) ON COLUMNS(*) INTO NAME column_name VALUE nonnull)
UNION ALL
SELECT 'web_visits' AS table_name, column_name, CAST((SELECT count(*) FROM web_visits) - nonnull AS BIGINT) AS nulls,
       CAST((SELECT count(*) FROM web_visits) AS BIGINT) AS rows
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM web_visits) ON COLUMNS(*) INTO NAME column_name VALUE nonnull)
UNION ALL
SELECT 'web_links' AS table_name, column_name, CAST((SELECT count(*) FROM web_links) - nonnull AS BIGINT) AS nulls,
       CAST((SELECT count(*) FROM web_links) AS BIGINT) AS rows
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM web_links) ON COLUMNS(*) INTO NAME column_name VALUE nonnull)

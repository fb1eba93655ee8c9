WITH versions AS (SELECT DISTINCT * FROM videos)
SELECT video_id, CAST(row_number() OVER w AS INTEGER) AS version, ts_data_update AS valid_from, lead(ts_data_update) OVER w AS valid_to,
       CASE WHEN row_number() OVER w > 1 THEN list_filter([
           CASE WHEN caption IS DISTINCT FROM lag(caption) OVER w THEN 'caption' END,
           CASE WHEN channel_id IS DISTINCT FROM lag(channel_id) OVER w THEN 'channel_id' END,
           CASE WHEN channel_text IS DISTINCT FROM lag(channel_text) OVER w THEN 'channel_text' END,
           CASE WHEN channel_title IS DISTINCT FROM lag(channel_title) OVER w THEN 'channel_title' END,
           CASE WHEN definition IS DISTINCT FROM lag(definition) OVER w THEN 'definition' END,
           CASE WHEN dimension IS DISTINCT FROM lag(dimension) OVER w THEN 'dimension' END,
           CASE WHEN duration IS DISTINCT FROM lag(duration) OVER w THEN 'duration' END,
           CASE WHEN etag IS DISTINCT FROM lag(etag) OVER w THEN 'etag' END,
           CASE WHEN kind IS DISTINCT FROM lag(kind) OVER w THEN 'kind' END,
           CASE WHEN projection IS DISTINCT FROM lag(projection) OVER w THEN 'projection' END,
           CASE WHEN safe_alcohol IS DISTINCT FROM lag(safe_alcohol) OVER w THEN 'safe_alcohol' END,
           CASE WHEN safe_blocked IS DISTINCT FROM lag(safe_blocked) OVER w THEN 'safe_blocked' END,
           CASE WHEN safe_game_rating IS DISTINCT FROM lag(safe_game_rating) OVER w THEN 'safe_game_rating' END,
           CASE WHEN safe_rating IS DISTINCT FROM lag(safe_rating) OVER w THEN 'safe_rating' END,
           CASE WHEN safe_restricted IS DISTINCT FROM lag(safe_restricted) OVER w THEN 'safe_restricted' END,
           CASE WHEN stats_comments IS DISTINCT FROM lag(stats_comments) OVER w THEN 'stats_comments' END,
           CASE WHEN stats_dislikes IS DISTINCT FROM lag(stats_dislikes) OVER w THEN 'stats_dislikes' END,
           CASE WHEN stats_favorite IS DISTINCT FROM lag(stats_favorite) OVER w THEN 'stats_favorite' END,
           CASE WHEN stats_likes IS DISTINCT FROM lag(stats_likes) OVER w THEN 'stats_likes' END,
           CASE WHEN stats_views IS DISTINCT FROM lag(stats_views) OVER w THEN 'stats_views' END,
           CASE WHEN topics IS DISTINCT FROM lag(topics) OVER w THEN 'topics' END,
           CASE WHEN topics_relevant IS DISTINCT FROM lag(topics_relevant) OVER w THEN 'topics_relevant' END,
           CASE WHEN ts_stats_update IS DISTINCT FROM lag(ts_stats_update) OVER w THEN 'ts_stats_update' END,
           CASE WHEN ts_video_published IS DISTINCT FROM lag(ts_video_published) OVER w THEN 'ts_video_published' END,
           CASE WHEN video_category_id IS DISTINCT FROM lag(video_category_id) OVER w THEN 'video_category_id' END,
           CASE WHEN video_language IS DISTINCT FROM lag(video_language) OVER w THEN 'video_language' END,
           CASE WHEN video_license IS DISTINCT FROM lag(video_license) OVER w THEN 'video_license' END,
           CASE WHEN video_seconds IS DISTINCT FROM lag(video_seconds) OVER w THEN 'video_seconds' END,
           CASE WHEN video_tags IS DISTINCT FROM lag(video_tags) OVER w THEN 'video_tags' END,
           CASE WHEN video_text IS DISTINCT FROM lag(video_text) OVER w THEN 'video_text' END,
           CASE WHEN video_title IS DISTINCT FROM lag(video_title) OVER w THEN 'video_title' END], lambda c: c IS NOT NULL) END AS changed
FROM versions WINDOW w AS (PARTITION BY video_id ORDER BY ts_data_update)

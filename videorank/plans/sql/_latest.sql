-- The latest crawled version of each video (DuckDB).
latest AS (SELECT DISTINCT ON (video_id) * FROM videos ORDER BY video_id, ts_data_update DESC)

WITH {ranked}
SELECT video_id, ts_data_update, score, xrank FROM ranked_tagged

WITH {ranked}
SELECT video_id, ts_data_update, xrank, age_tags, age_days, absolute_rank, hashtags FROM ranked_tagged

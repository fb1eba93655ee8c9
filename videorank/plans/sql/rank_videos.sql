WITH {ranked}
SELECT video_id, ts_data_update, xrank, age_tags, age_days, absolute_rank, rank_status, hashtags FROM ranked_tagged

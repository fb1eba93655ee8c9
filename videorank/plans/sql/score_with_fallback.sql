WITH {ranked}
SELECT video_id, ts_data_update, rank_status, age_days, score, age_tags, absolute_rank FROM ranked_tagged

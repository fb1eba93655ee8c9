WITH {ranked}
SELECT video_id, ts_data_update, rank_status FROM ranked_tagged WHERE rank_status <> 'ok'

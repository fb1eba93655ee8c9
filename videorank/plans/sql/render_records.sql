WITH {ranked}, {records}
SELECT video_id, ts_data_update, xrank, record FROM rendered

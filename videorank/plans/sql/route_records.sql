WITH {ranked}, {records}
SELECT video_id, ts_data_update, record, shard FROM routed

SELECT video_id, ts_data_update,
       CAST(('0x' || substr(md5('0:' || coalesce(video_id, '') || ':' || coalesce(CAST(epoch_us(ts_data_update) AS VARCHAR), '')), 1, 8))::BIGINT % 201 AS INTEGER) AS shard
FROM videos

WITH {merged},
due AS (
  SELECT m.*, m.ts_data_update > TIMESTAMPTZ '2016-12-20 00:00:00+00' AS new_data,
         m.updated AND coalesce(w.ts_ingested > TIMESTAMPTZ '2016-12-20 00:00:00+00', false) AS new_stats
  FROM merged m LEFT JOIN winner w ON w.video_id = m.video_id),
changed AS (SELECT * FROM due WHERE new_data OR new_stats),
{ranked:changed}, {records}
SELECT video_id, new_data, new_stats, absolute_rank, shard, record FROM routed

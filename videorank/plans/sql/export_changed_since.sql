WITH {latest}, changed AS (SELECT * FROM latest WHERE ts_data_update > TIMESTAMPTZ '2016-12-20 00:00:00+00'),
{ranked:changed}, {records},
per_shard AS (SELECT shard, count(*) AS records FROM routed GROUP BY shard),
shards AS (SELECT CAST(range AS INTEGER) AS shard FROM range(201))
SELECT s.shard, CAST(coalesce(p.records, 0) AS BIGINT) AS records FROM shards s LEFT JOIN per_shard p USING (shard)

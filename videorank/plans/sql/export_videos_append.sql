WITH {ranked}, {records},
per_shard AS (SELECT shard, count(*) AS records FROM routed GROUP BY shard),
shards AS (SELECT CAST(range AS INTEGER) AS shard FROM range(201)),
run AS (SELECT s.shard, CAST(coalesce(p.records, 0) AS BIGINT) AS records FROM shards s LEFT JOIN per_shard p USING (shard))
SELECT shard, records AS records_before, records AS records_added, 2 * records AS records_after FROM run

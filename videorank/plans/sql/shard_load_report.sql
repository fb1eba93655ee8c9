WITH {ranked}, {records},
per_shard AS (SELECT shard, count(*) AS records, sum(strlen(record) + 2) AS bytes FROM routed GROUP BY shard),
shards AS (SELECT CAST(range AS INTEGER) AS shard FROM range(201))
SELECT s.shard, CAST(coalesce(p.records, 0) AS BIGINT) AS records, CAST(coalesce(p.bytes, 0) AS BIGINT) AS bytes,
       CAST(coalesce(p.records, 0) AS DOUBLE) / (SELECT count(*) FROM routed) AS share
FROM shards s LEFT JOIN per_shard p USING (shard)

WITH {ranked}, {records},
pieces AS (SELECT shard, unnest(string_split(record, chr(10) || chr(10))) AS record FROM routed)
SELECT shard, record FROM pieces WHERE record <> ''

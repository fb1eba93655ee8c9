WITH k AS (
  SELECT 'customer' AS table_name, CAST(count(DISTINCT c_custkey) AS BIGINT) AS keys FROM customer
  UNION ALL SELECT 'orders', count(DISTINCT o_orderkey) FROM orders
  UNION ALL SELECT 'lineitem', count(DISTINCT l_orderkey) FROM lineitem
  UNION ALL SELECT 'events', count(DISTINCT event_id) FROM events)
SELECT table_name, keys, printf('  %-15s %16s', table_name, format('{:,}', keys)) AS line FROM k

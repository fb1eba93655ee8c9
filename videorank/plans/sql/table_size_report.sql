WITH k AS (
  SELECT 'visited_domains' AS table_name, CAST(count(DISTINCT domain_id) AS BIGINT) AS keys FROM web_domains WHERE kind = 'visited'
  UNION ALL SELECT 'linked_domains', count(DISTINCT domain_id) FROM web_domains WHERE kind = 'linked'
  UNION ALL SELECT 'web_visits', count(DISTINCT visit_id) FROM web_visits
  UNION ALL SELECT 'web_links', count(DISTINCT link_id) FROM web_links)
SELECT table_name, keys, printf('  %-15s %16s', table_name, format('{:,}', keys)) AS line FROM k

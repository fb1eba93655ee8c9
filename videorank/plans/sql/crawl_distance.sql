WITH RECURSIVE pairs AS (
  SELECT DISTINCT from_domain_id AS a, to_domain_id AS b FROM web_links
  WHERE from_domain_id IN (SELECT domain_id FROM web_domains) AND to_domain_id IN (SELECT domain_id FROM web_domains)),
steps(domain_id, distance) AS (
  SELECT domain_id, 0 FROM web_domains WHERE domain_id = 1
  UNION
  SELECT b, distance + 1 FROM steps JOIN pairs ON a = domain_id WHERE distance < 60),
reached AS (SELECT domain_id, min(distance) AS distance FROM steps GROUP BY domain_id)
SELECT domain_id, host, distance FROM web_domains LEFT JOIN reached USING (domain_id)

WITH sites AS (
  SELECT domain_id, regexp_replace(regexp_replace(lower(trim(host)), '^www\.', ''), '\.$', '') AS site FROM web_domains),
once AS (SELECT DISTINCT visit_id, domain_id, bytes, http_status FROM web_visits),
v AS (SELECT domain_id, count(*) AS visits, sum(bytes) AS bytes, count(*) FILTER (WHERE http_status BETWEEN 200 AND 299) AS ok_visits
      FROM once GROUP BY domain_id),
i AS (SELECT to_domain_id AS domain_id, count(*) AS inbound_links FROM web_links WHERE to_domain_id IS NOT NULL GROUP BY 1),
o AS (SELECT from_domain_id AS domain_id, count(*) AS outbound_links FROM web_links GROUP BY 1)
SELECT s.site, CAST(count(DISTINCT s.domain_id) AS BIGINT) AS domain_ids,
       CAST(coalesce(sum(v.visits), 0) AS BIGINT) AS visits, CAST(coalesce(sum(v.bytes), 0) AS BIGINT) AS bytes,
       CAST(coalesce(sum(v.ok_visits), 0) AS BIGINT) AS ok_visits,
       CAST(coalesce(sum(i.inbound_links), 0) AS BIGINT) AS inbound_links,
       CAST(coalesce(sum(o.outbound_links), 0) AS BIGINT) AS outbound_links
FROM sites s LEFT JOIN v USING (domain_id) LEFT JOIN i USING (domain_id) LEFT JOIN o USING (domain_id)
GROUP BY s.site

"""The web-crawl tables: rolling domain ids up to the sites they name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Host spellings that name the same site: case, surrounding spaces, a leading 'www.' and a
# trailing dot make no difference.
WWW_PREFIX = r"^www\."
TRAILING_DOT = r"\.$"


def site_of(host_col: Column) -> Column:
    """The site a host names: lower case, trimmed, without a leading 'www.' or a trailing dot."""
    h = F.lower(F.trim(host_col))
    return F.regexp_replace(F.regexp_replace(h, WWW_PREFIX, ""), TRAILING_DOT, "")


def site_rollup(domains: DataFrame, visits: DataFrame, links: DataFrame) -> DataFrame:
    """Per site: domain ids, distinct visits, bytes fetched, successful fetches, links in and out.

    Every fact table is reduced to one row per domain id first (visits after dropping repeated
    deliveries of a visit id), with map-side partial aggregation, so the hot domain is combined in
    every task; only then are domain ids mapped to sites, a join between one-row-per-key sides.
    Hosts that are null form one group with a null site.
    """
    sites = domains.select("domain_id", site_of(F.col("host")).alias("site"))
    once = visits.groupBy("visit_id").agg(
        F.first("domain_id").alias("domain_id"), F.first("bytes").alias("bytes"),
        F.first("http_status").alias("http_status"),
    )
    per_domain_visits = once.groupBy("domain_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("bytes").alias("bytes"),
        F.count_if(F.col("http_status").between(200, 299)).alias("ok_visits"),
    )
    inbound = links.where(F.col("to_domain_id").isNotNull()).groupBy(F.col("to_domain_id").alias("domain_id")).agg(
        F.count(F.lit(1)).alias("inbound_links")
    )
    outbound = links.groupBy(F.col("from_domain_id").alias("domain_id")).agg(F.count(F.lit(1)).alias("outbound_links"))
    per_domain = (
        sites.join(per_domain_visits, "domain_id", "left")
        .join(inbound, "domain_id", "left")
        .join(outbound, "domain_id", "left")
    )
    return per_domain.groupBy("site").agg(
        F.count_distinct("domain_id").alias("domain_ids"),
        F.coalesce(F.sum("visits"), F.lit(0)).cast("bigint").alias("visits"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.sum("ok_visits"), F.lit(0)).cast("bigint").alias("ok_visits"),
        F.coalesce(F.sum("inbound_links"), F.lit(0)).cast("bigint").alias("inbound_links"),
        F.coalesce(F.sum("outbound_links"), F.lit(0)).cast("bigint").alias("outbound_links"),
    )


def domain_link_rank(domains: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """Each domain's PageRank over the distinct links between ``domains``, with its links in and out.

    Links from or to nowhere, to domains not in the table, or of a domain to itself don't count. A
    domain without links out gives its score to all alike. Every score is within ``tolerance``
    (relative) of the exact solution: after n steps from equal scores, a step that changes no score
    by more than a share c leaves an error below c * (n + 1 / (1 - damping)).
    """
    known = domains.select("domain_id")
    pairs = (links.select(F.col("from_domain_id").alias("source"), F.col("to_domain_id").alias("target")).where("source <> target").distinct()
             .join(known.withColumnRenamed("domain_id", "source"), "source", "left_semi")
             .join(known.withColumnRenamed("domain_id", "target"), "target", "left_semi").checkpoint())
    ends = pairs.select(F.explode(F.array(F.struct(F.col("source").alias("id"), F.lit(1).alias("out")),
                                          F.struct(F.col("target").alias("id"), F.lit(0).alias("out")))).alias("end"))
    counts = ends.groupBy(F.col("end.id").alias("domain_id")).agg(F.count_if(F.col("end.out") == 0).alias("links_in"), F.sum("end.out").alias("links_out"))
    scores = domains.select("domain_id", "host").join(counts, "domain_id", "left").fillna(0, ["links_in", "links_out"])
    total = domains.count()
    scores = scores.withColumn("score", F.lit(1 / max(total, 1))).checkpoint()
    step, change = 0, 1.0
    while total and change * (step + 1 / (1 - damping)) > tolerance:
        idle = scores.where("links_out = 0").agg(F.sum("score")).first()[0] or 0.0
        given = pairs.join(scores.select(F.col("domain_id").alias("source"), F.try_divide("score", "links_out").alias("share")), "source")
        given = given.groupBy(F.col("target").alias("domain_id")).agg(F.sum("share").alias("received"))
        new = (1 - damping) / total + damping * (F.coalesce("received", F.lit(0.0)) + idle / total)
        after = scores.join(given, "domain_id", "left").withColumn("before", F.col("score")).withColumn("score", new).drop("received").checkpoint()
        change = after.agg(F.max(F.abs(F.col("score") / F.col("before") - 1))).first()[0]
        scores, step = after.drop("before"), step + 1
    return scores.select("domain_id", "host", "links_in", "links_out", "score")


def crawl_distance(domains: DataFrame, links: DataFrame, start: Sequence[int]) -> DataFrame:
    """The fewest links that lead from any of the domains ``start`` to each domain (``distance``); null if none do.

    Links are followed in their direction and count only between ``domains``. Each step follows the
    links out of the domains reached last and keeps those not reached before, so that a link is followed once.
    """
    known = domains.select("domain_id")
    pairs = (links.select(F.col("from_domain_id").alias("source"), F.col("to_domain_id").alias("domain_id")).where("source <> domain_id").distinct()
             .join(known, "domain_id", "left_semi").join(known.withColumnRenamed("domain_id", "source"), "source", "left_semi").checkpoint())
    last = known.where(F.col("domain_id").isin(list(start))).distinct().withColumn("distance", F.lit(0)).checkpoint()
    reached = last
    while not last.isEmpty():
        ahead = pairs.join(last.select(F.col("domain_id").alias("source"), "distance"), "source").select("domain_id", (F.col("distance") + 1).alias("distance")).distinct()
        last = ahead.join(reached, "domain_id", "left_anti").checkpoint()
        reached = reached.unionByName(last).checkpoint()
    return domains.select("domain_id", "host").join(reached, "domain_id", "left")

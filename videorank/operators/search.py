"""The word index over the catalog: which videos hold a word, in which field, and how high they rank."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from videorank.operators.skew import look_up

# A term starts with a letter or digit and runs on over letters, digits and combining marks.
TERM = r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*"

ROWS_PER_FILE = 500_000  # of the stored index; a task sorts the rows of one file

FIELDS = {"in_title": "video_title", "in_tags": "video_tags", "in_text": "video_text"}


def terms_of(text: Column) -> Column:
    """The lower-cased terms of a text in order; a null text has none."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TERM), F.lit(0)), lambda term: F.lower(term))


def video_terms(scored: DataFrame) -> DataFrame:
    """One row per term and video of ``scored`` (one row per video, with ``absolute_rank``).

    ``in_title``, ``in_tags`` and ``in_text`` count the term's occurrences. Each video's words are sorted and cut
    where the term changes, so a task never holds the terms of more than one video.
    """
    def words(name: str, field: str) -> Column:
        return F.transform(terms_of(F.col(field)), lambda term: F.struct(term.alias("term"), F.lit(name).alias("place")))

    def starts_term(i: Column) -> Column:
        return (i == 0) | (F.get("words", i)["term"] != F.get("words", i - 1)["term"])

    def same_term(start: Column, i: Column) -> Column:
        return F.slice("words", start + 1, F.coalesce(F.get("starts", i + 1), F.size("words")) - start)

    found = scored.select("video_id", "absolute_rank", F.sort_array(F.concat(*[words(*f) for f in FIELDS.items()])).alias("words"))
    places = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1))
    found = found.select("*", F.filter(places, starts_term).alias("starts"))
    found = found.select("video_id", "absolute_rank", F.explode(F.transform("starts", same_term)).alias("same"))
    counts = [F.size(F.filter("same", lambda word: word["place"] == name)).cast("bigint").alias(name) for name in FIELDS]
    return found.select(F.col("same")[0]["term"].alias("term"), "video_id", *counts, "absolute_rank")


def search_terms(scored: DataFrame) -> DataFrame:
    """The rows of :func:`video_terms` with ``term_videos``, the number of videos that hold the term.

    Terms are lower-cased; null fields have none. A common term's videos are counted
    before the shuffle and the counts broadcast, so that they are never gathered in one task.
    """
    terms = video_terms(scored).checkpoint()
    spread = terms.groupBy("term").agg(F.count(F.lit(1)).alias("term_videos")).checkpoint()
    return look_up(terms, spread, "term", counts=spread).select("term", "video_id", *FIELDS, "term_videos", "absolute_rank")


def tier_bounds(scored: DataFrame) -> list[int]:
    """The least rank of the best hundredth and of the best tenth of the videos."""
    found = scored.agg(F.percentile_approx("absolute_rank", [0.99, 0.9])).first()[0]
    return sorted(set(found or []), reverse=True)


def write_search_index(terms: DataFrame, path: str, bounds: Sequence[int] = ()) -> DataFrame:
    """Store ``terms`` in term order and read them back.

    Videos that rank at least ``bounds[0]`` go to the folder of the first tier, those from ``bounds[1]`` to the
    second, and so on, as most searches end with the best videos. In a tier, each file holds a range of terms and
    each of its row groups a smaller one, so that a filter on ``term`` reads only where the term can
    be. A common term spreads over several files. A larger index has more files, not larger ones.
    """
    tier = sum((F.when(F.col("absolute_rank") < bound, 1).otherwise(0) for bound in bounds), F.lit(0))
    order, files = ["tier", "term", "video_id"], terms.count() // ROWS_PER_FILE + 1
    placed = terms.withColumn("tier", tier).repartitionByRange(files, *order).sortWithinPartitions(*order)
    placed.write.mode("overwrite").partitionBy("tier").parquet(path)
    return terms.sparkSession.read.parquet(path).drop("tier")


def find_videos(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The videos that hold ``word``, the highest ranked first."""
    return spark.read.parquet(path).drop("tier").where(F.col("term") == F.lower(F.lit(word))).orderBy(F.desc("absolute_rank"), "video_id")


def search_videos(spark: SparkSession, path: str, queries: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` best ranked videos that hold every term of a query in any field, for each of ``queries``.

    Returns ``query``, ``position`` from 1, ``video_id`` and ``absolute_rank``; ties go to the smaller id. A
    query given twice is answered once; one without terms or matches has no row. The tiers of the index at
    ``path`` are read from the best one on, until each query has its videos: all terms of a video
    are in one tier, and no video of a later tier ranks higher.
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string").select("query", F.array_distinct(terms_of(F.col("query"))).alias("terms"))
    missing = {r["query"]: (k, r["terms"]) for r in asked.collect() if r["terms"]}
    index = spark.read.parquet(path)
    found: list[tuple] = []
    for tier in sorted({int(t) for file in index.inputFiles() for t in re.findall(r"/tier=(\d+)/", file)}):
        if not missing:
            break
        matches = best_matches(index.where(F.col("tier") == tier), {q: terms for q, (_, terms) in missing.items()}, k).collect()
        for query, (left, terms) in list(missing.items()):
            best = sorted((r["position"], r["video_id"], r["absolute_rank"]) for r in matches if r["query"] == query)[:left]
            found += [(query, k - left + position, video, rank) for position, video, rank in best]
            missing[query] = (left - len(best), terms)
        missing = {q: m for q, m in missing.items() if m[0]}
    return spark.createDataFrame(found, "query string, position int, video_id string, absolute_rank long")


def best_matches(index: DataFrame, queries: dict[str, list[str]], k: int) -> DataFrame:
    """The ``k`` best rows of ``index`` for each query, given with its distinct terms."""
    spark = index.sparkSession
    asked = spark.createDataFrame([(q, t, len(terms)) for q, terms in queries.items() for t in terms], "query string, term string, terms long")
    held = index.where(F.col("term").isin(sorted({t for terms in queries.values() for t in terms}))).select("term", "video_id", "absolute_rank")
    whole = held.join(F.broadcast(asked), "term").groupBy("query", "video_id", "terms").agg(F.first("absolute_rank").alias("absolute_rank"), F.count(F.lit(1)).alias("held"))
    order = Window.partitionBy("query").orderBy(F.desc("absolute_rank"), "video_id")
    return whole.where(F.col("held") == F.col("terms")).select("query", F.row_number().over(order).alias("position"), "video_id", "absolute_rank").where(F.col("position") <= k)

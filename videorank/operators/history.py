"""Looking back: the versions of each video, and what was known about it at a given moment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from videorank.functions.ranking import utc_day_number
from videorank.operators.ranking import score_with_fallback
from videorank.operators.skew import look_up

RANKED_COUNTERS = ["stats_views", "stats_likes", "stats_dislikes"]
SLICE_MICROS = 3_600_000_000  # a video's feed is cut into slices of an hour


def version_history(videos: DataFrame) -> DataFrame:
    """Every crawled version of each video, with all its columns and when it was valid.

    Adds ``version`` (from 1 in order of ``ts_data_update``), ``valid_from``, ``valid_to`` (exclusive; null for the
    latest) and ``changed``: the names of the columns that differ from the version before, in order, null
    for the first. Repeated copies count once; null equals null.
    """
    key = ["video_id", "ts_data_update"]
    fields = sorted(set(videos.columns) - set(key))
    versions = videos.groupBy(*key).agg(*[F.first(c).alias(c) for c in videos.columns if c not in key])
    order = Window.partitionBy("video_id").orderBy("ts_data_update")
    numbered = versions.select(*videos.columns, F.row_number().over(order).alias("version"), F.col("ts_data_update").alias("valid_from"),
                               F.lead("ts_data_update").over(order).alias("valid_to"), F.lag(F.struct(*fields)).over(order).alias("before"))
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in fields]))
    return numbered.withColumn("changed", F.when(F.col("version") > 1, differing)).drop("before")


def catalog_at(history: DataFrame, moment: datetime) -> DataFrame:
    """The version of each video that was valid at ``moment``, from a table made by :func:`version_history`."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def counters_at(moments: DataFrame, updates: DataFrame, time_col: str) -> DataFrame:
    """``moments`` (with ``video_id`` and a time) with the counters that the stats feed had measured before then.

    Each counter is the latest usable value, neither null nor negative, measured before the moment; ties go to the
    greatest update id. Null if there is none. Moments and measurements are put in order within an hour of one
    video, and each hour starts from what the hours before it left, so that a video with a large
    share of the feed is spread over as many tasks as it has hours.
    """
    columns = moments.columns
    at = F.unix_micros
    measured = updates.select("video_id", at("ts_stats_update").alias("_at"), F.col("update_id").alias("_update"), F.lit(None).alias("_moment"),
                              *[F.when(F.col(c) >= 0, F.col(c)).alias(c) for c in RANKED_COUNTERS])
    asked = moments.select("video_id", at(time_col).alias("_at"), F.lit(None).cast("long").alias("_update"), F.struct(*columns).alias("_moment"),
                           *[F.lit(None).cast("long").alias(c) for c in RANKED_COUNTERS])
    events = asked.unionByName(measured).withColumn("_slice", F.floor(F.col("_at") / SLICE_MICROS))

    def last(counter: str) -> Column:
        return F.max(F.when(F.col(counter).isNotNull(), F.struct("_at", "_update", counter)))[counter]

    slices = events.groupBy("video_id", "_slice").agg(*[last(c).alias(c) for c in RANKED_COUNTERS])
    earlier = Window.partitionBy("video_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("video_id", "_slice", *[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in RANKED_COUNTERS])
    # What was carried comes first in its slice, and a moment before what was measured at the same time.
    start = carried.select("video_id", F.lit(None).cast("long").alias("_at"), F.lit(None).cast("long").alias("_update"), F.lit(None).alias("_moment"), *RANKED_COUNTERS, "_slice")
    sofar = Window.partitionBy("video_id", "_slice").orderBy(F.asc_nulls_first("_at"), F.asc_nulls_first("_update")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = start.unionByName(events).select("_moment", *[F.last(c, ignorenulls=True).over(sofar).alias(c) for c in RANKED_COUNTERS])
    return known.where("_moment is not null").select("_moment.*", *RANKED_COUNTERS)


def rank_at_visit(visits: DataFrame, videos: DataFrame, updates: DataFrame) -> DataFrame:
    """The rank that each embedded video had when the crawler saw the page.

    One row per ``visit_id`` with a video: ``rank_status`` and ``absolute_rank`` as of the visit's UTC day, by the
    counters known at the visit; null if ``videos`` (one row per video) lacks it.
    """
    once = visits.where(F.col("video_id").isNotNull()).groupBy("visit_id").agg(*[F.first(c).alias(c) for c in ("domain_id", "video_id", "ts_visit")])
    known = look_up(counters_at(once, updates, "ts_visit"), videos.select("video_id", "video_title", "ts_video_published", F.lit(True).alias("known")), "video_id",
                    counts=visits.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(F.count(F.lit(1)).alias("n")))
    scored = score_with_fallback(known, F.date_from_unix_date(utc_day_number(F.col("ts_visit"))))
    return scored.select("visit_id", "domain_id", "video_id", "ts_visit", *[F.when(F.col("known"), F.col(c)).alias(c) for c in ("rank_status", "absolute_rank")])

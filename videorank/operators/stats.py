"""Applying the stats feed: latest snapshot per video, and the upsert into the video rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from videorank.schema import STAT_COUNTERS

# A snapshot's ordering fields come first, so the struct maximum is the winning snapshot:
# the latest measurement, ties to the greatest update id. Repeated deliveries are identical
# and cannot change a maximum, and arrival time plays no part.
SNAPSHOT_FIELDS = ["ts_stats_update", "update_id", *STAT_COUNTERS]

MERGED_STAT_COLUMNS = ["video_id", "ts_stats_update", *STAT_COUNTERS, "updated"]


def snapshot_struct() -> Column:
    return F.struct(*[F.col(c) for c in SNAPSHOT_FIELDS])


def winning_snapshots(updates: DataFrame, *more: str) -> DataFrame:
    """``(video_id, winner)``: each video's winning snapshot as a struct, partially aggregated map-side.

    The struct also holds the columns ``more``; they don't decide, as an update id's copies are equal.
    """
    return updates.groupBy("video_id").agg(F.max(F.struct(*SNAPSHOT_FIELDS, *more)).alias("winner"))


def combine_winners(winners: DataFrame) -> DataFrame:
    """Reduce several partial ``(video_id, winner)`` sets (for instance one per micro-batch) to one."""
    return winners.groupBy("video_id").agg(F.max("winner").alias("winner"))


def latest_stat_snapshots(updates: DataFrame) -> DataFrame:
    """Each video's most recent measurement with the number of distinct snapshots it received."""
    agg = updates.groupBy("video_id").agg(
        F.max(snapshot_struct()).alias("w"), F.count_distinct("update_id").alias("snapshots")
    )
    return agg.select(
        "video_id",
        *[F.col(f"w.{c}").alias(c) for c in SNAPSHOT_FIELDS[1:2] + SNAPSHOT_FIELDS[0:1] + STAT_COUNTERS],
        "snapshots",
    )


def apply_snapshots(latest_videos: DataFrame, winners: DataFrame, how: str = "left") -> DataFrame:
    """Upsert winning snapshots into one-row-per-video data, as the keyed store applies writes.

    A snapshot applies when it exists and the row's ``ts_stats_update`` is null or earlier; then
    the row takes its time and each counter it carries (a null counter keeps the stored value).
    Snapshots for unknown videos add no row. ``updated`` tells whether a snapshot applied.
    Both inputs are keyed by ``video_id``, so the join has no hot key. ``how="inner"`` keeps only
    the videos that have a snapshot.
    """
    columns = latest_videos.columns
    v = latest_videos.alias("v")
    w = winners.alias("s")
    joined = v.join(w, F.col("v.video_id") == F.col("s.video_id"), how)
    applies = F.col("s.winner").isNotNull() & (
        F.col("v.ts_stats_update").isNull() | (F.col("v.ts_stats_update") < F.col("s.winner.ts_stats_update"))
    )
    out = []
    for c in columns:
        if c == "ts_stats_update":
            out.append(F.when(applies, F.col("s.winner.ts_stats_update")).otherwise(F.col("v.ts_stats_update")).alias(c))
        elif c in STAT_COUNTERS:
            out.append(
                F.when(applies, F.coalesce(F.col(f"s.winner.{c}"), F.col(f"v.{c}"))).otherwise(F.col(f"v.{c}")).alias(c)
            )
        else:
            out.append(F.col(f"v.{c}").alias(c))
    out.append(applies.alias("updated"))
    return joined.select(*out)


def merge_stat_updates(latest_videos: DataFrame, updates: DataFrame) -> DataFrame:
    """The latest video rows with the stats feed applied (all video columns plus ``updated``)."""
    return apply_snapshots(latest_videos, winning_snapshots(updates))


def unknown_video_snapshots(updates: DataFrame, videos: DataFrame) -> DataFrame:
    """Per source and day of measurement (UTC): snapshots and videos that ``videos`` doesn't have.

    Repeated deliveries count once. Ids are compared exactly.
    """
    unknown = updates.join(videos.select("video_id"), "video_id", "left_anti")
    day = F.to_date(F.to_utc_timestamp("ts_stats_update", F.current_timezone()))
    return unknown.groupBy("source", day.alias("day")).agg(
        F.count_distinct("update_id").alias("snapshots"), F.count_distinct("video_id").alias("unknown_videos"))


def view_growth(updates: DataFrame, titles: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Each video's views at ``as_of`` (00:00 UTC) and what it gained in the last two spans of ``days``.

    The views at a time are those of the latest usable measurement before it. One aggregation finds
    all three, so that no video's snapshots are gathered in one task.
    """
    at = F.unix_micros("ts_stats_update")
    usable = updates.where(F.col("stats_views") >= 0)
    views = {name: F.max(F.when(at < utc_micros(as_of, -days * spans), F.struct("ts_stats_update", "update_id", "stats_views")))["stats_views"]
             for spans, name in enumerate(("a", "b", "c"))}
    found = usable.groupBy("video_id").agg(*[v.alias(name) for name, v in views.items()]).where("a is not null")
    return found.join(titles.select("video_id", "video_title"), "video_id", "left").select(
        "video_id", "video_title", F.col("a").alias("views"), (F.col("a") - F.col("b")).alias("gained"),
        (F.col("b") - F.col("c")).alias("gained_before"))


def utc_micros(day: date | str, days: int) -> int:
    """Microseconds from 1970 to 00:00 UTC some ``days`` after ``day``."""
    return ((date.fromisoformat(str(day)) - date(1970, 1, 1)).days + days) * 86_400_000_000


# A snapshot counts as late when it arrives more than a day after it was measured.
LATE_AFTER_SECONDS = 86_400


def stats_feed_lag_report(updates: DataFrame) -> DataFrame:
    """Per feed source: snapshots, late ones, the arrival lag (median, 99th percentile, maximum, in
    seconds) and snapshots with a negative view count; repeated deliveries count once.

    The lag sizes how long the stream must keep accepting a video's older measurements.
    """
    once = updates.groupBy("update_id").agg(
        F.first("source").alias("source"),
        F.first("ts_stats_update").alias("measured"),
        F.first("ts_ingested").alias("ingested"),
        F.first("stats_views").alias("stats_views"),
    )
    lag = (F.unix_micros("ingested") - F.unix_micros("measured")) / 1_000_000
    return once.withColumn("lag", lag).groupBy("source").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(F.col("lag") > LATE_AFTER_SECONDS).alias("late_snapshots"),
        F.percentile_approx("lag", 0.5, 10000).cast("double").alias("median_lag_seconds"),
        F.percentile_approx("lag", 0.99, 10000).cast("double").alias("p99_lag_seconds"),
        F.max("lag").cast("double").alias("max_lag_seconds"),
        F.count_if(F.col("stats_views") < 0).alias("negative_views"),
    )

"""Testing the rank against what happened next: does it order videos by the views they gain?"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from videorank.operators.ranking import score_with_fallback
from videorank.operators.reports import fill_missing
from videorank.operators.skew import look_up
from videorank.operators.stats import utc_micros

RANKED_BY = ["stats_views", "stats_likes", "stats_dislikes"]
ALL = "all"
BANDS = 200  # parts of the value range that are counted through separately


def rank_backtest(latest_videos: DataFrame, updates: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Per age band, and for ``all`` videos, how the rank ``days`` before ``as_of`` agrees with the views gained since.

    Returns ``(age_tags, videos, agreement)``. Videos are ranked by the counters known at that time
    and count if none took a fallback, they were published by then and their gain is known. The
    agreement is Spearman's rank correlation, from -1 to 1: null if all ranks or all gains are equal.
    """
    then = date.fromisoformat(str(as_of)) - timedelta(days=days)
    measured = F.unix_micros("ts_stats_update")

    def known(counter: str, before: int):
        usable = (measured < before) & (F.col(counter) >= 0)
        return F.max(F.when(usable, F.struct("ts_stats_update", "update_id", counter)))[counter]

    counters = updates.groupBy("video_id").agg(*[known(c, utc_micros(then, 0)).alias(c) for c in RANKED_BY],
                                               known("stats_views", utc_micros(then, days)).alias("_views_now"))
    counters = counters.where("stats_views is not null")
    ranked = score_with_fallback(latest_videos.drop(*RANKED_BY).join(counters, "video_id"), then)
    counted = ranked.where((F.col("rank_status") == "ok") & (F.unix_micros("ts_video_published") < utc_micros(then, 0)))
    pairs = counted.select(F.explode(F.array("age_tags", F.lit(ALL))).alias("age_tags"), F.col("absolute_rank").alias("x"),
                           (F.col("_views_now") - F.col("stats_views")).alias("y"))
    return spearman(pairs, "age_tags", "x", "y", keys=[ALL]).withColumnsRenamed({"rows": "videos", "correlation": "agreement"})


def spearman(pairs: DataFrame, group: str, x: str, y: str, keys: list[str] | None = None) -> DataFrame:
    """Spearman's rank correlation of two whole-number columns per group: ``(group, rows, correlation)``.

    Equal values share their mean position. The correlation is rounded to six decimals, and null if
    either column has one value only. Groups listed in ``keys`` get a row even without pairs. Nothing
    sorts a whole group in one task: values are counted first, and then numbered in bands.
    """
    pairs = pairs.groupBy(group, x, y).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    placed = pairs
    for value in (x, y):
        key = F.struct(group, value)
        positions = _mean_positions(pairs, group, value).select(key.alias("_key"), F.col("position").alias(f"_{value}"))
        placed = look_up(placed.withColumn("_key", key), positions, "_key").drop("_key")
    weight, px, py = F.col("rows"), F.col(f"_{x}"), F.col(f"_{y}")  # positions run from -0.5 to 0.5, so their mean is 0
    spread = F.sqrt(F.sum(weight * px * px)) * F.sqrt(F.sum(weight * py * py))
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    found = placed.groupBy(group).agg(F.sum("rows").alias("rows"), F.when(varies, F.round(F.sum(weight * px * py) / F.nullif(spread, F.lit(0.0)), 6)).alias("correlation"))
    if keys:
        listed = fill_missing(found, pairs.sparkSession.createDataFrame([(k,) for k in keys], f"{group} string"), group, ["rows"])
        found = listed.join(found.select(group, "correlation"), group, "left")
    return found


def _mean_positions(pairs: DataFrame, group: str, value: str) -> DataFrame:
    """``(group, value, position)``: each value's mean position among the rows of its group, from -0.5 to 0.5."""
    counts = pairs.groupBy(group, value).agg(F.sum("rows").alias("n"))
    cuts = counts.approxQuantile(value, [i / BANDS for i in range(1, BANDS)], 0.2 / BANDS)
    band = F.size(F.filter(F.lit(sorted(set(cuts))) if cuts else F.array().cast("array<double>"), lambda cut: cut <= F.col(value)))
    counts = counts.withColumn("_band", band)
    bands = counts.groupBy(group, "_band").agg(F.sum("n").alias("_in_band"))
    through = Window.partitionBy(group).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select(group, "_band", F.coalesce(F.sum("_in_band").over(through), F.lit(0)).alias("_before"),
                         F.sum("_in_band").over(Window.partitionBy(group)).alias("_total"))
    within = Window.partitionBy(group, "_band").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("_before") + F.sum("n").over(within)
    position = (last - (F.col("n") - 1) / 2 - (F.col("_total") + 1) / 2) / F.col("_total")
    return counts.join(bands, [group, "_band"]).select(group, value, position.alias("position"))

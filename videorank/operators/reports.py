"""Reports over ranked videos and routed records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from videorank.functions.ranking import RANK_STATUSES, age_band, age_days, utc_day_number
from videorank.schema import SHARD_COUNT


def all_shards(spark: SparkSession, shard_count: int = SHARD_COUNT) -> DataFrame:
    """The shard numbers 0..n-1 as an INT column ``shard``."""
    return spark.range(shard_count).select(F.col("id").cast("int").alias("shard"))


def fill_missing(counts: DataFrame, keys: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """``counts`` with a zero row for every key of ``keys`` it lacks (``keys`` holds the key column).

    A union and a second aggregate over the few result rows, rather than an outer join: a join
    would let the optimizer push an inferred ``key IS NOT NULL`` below the aggregate and compute
    a derived key twice per input row.
    """
    zeros = keys.select(F.col(key), *[F.lit(0).cast("bigint").alias(m) for m in measures])
    both = counts.select(key, *[F.col(m).cast("bigint").alias(m) for m in measures]).unionByName(zeros)
    return both.groupBy(key).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


def rank_status_report(ranked: DataFrame) -> DataFrame:
    """Rows and distinct videos per rank status, all six statuses listed (zero counts included)."""
    spark = ranked.sparkSession
    statuses = spark.createDataFrame([(s,) for s in RANK_STATUSES], "rank_status string")
    counts = ranked.groupBy("rank_status").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos")
    )
    return fill_missing(counts, statuses, "rank_status", ["rows", "videos"])


def age_band_counts(ranked: DataFrame) -> DataFrame:
    """Rows per age tag list, with how many of them ranked without a fallback."""
    return ranked.groupBy("age_tags").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("rank_status") == "ok").alias("ok_rows")
    )


def shard_load_report(routed: DataFrame, shard_count: int = SHARD_COUNT) -> DataFrame:
    """Records, bytes (UTF-8 record length plus the two-byte separator) and share per shard.

    Counted with a partial aggregate, so hot shards cost no more than cold ones; the share is
    taken over the 201-row result only.
    """
    per_shard = routed.groupBy("shard").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.octet_length("record") + 2).alias("bytes")
    )
    filled = fill_missing(per_shard, all_shards(routed.sparkSession, shard_count), "shard", ["records", "bytes"])
    total = F.sum("records").over(Window.partitionBy(F.lit(0)))
    return filled.withColumn("share", (F.col("records") / total).cast("double"))


def top_ranked_videos(ranked_latest: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` rows ranked without fallback that have the greatest absolute rank.

    Ties go to the smaller id. Ordering plus limit plans as a distributed top-k; numbering then
    runs over at most ``k`` rows.
    """
    top = (
        ranked_latest.where(F.col("rank_status") == "ok")
        .orderBy(F.col("absolute_rank").desc(), F.col("video_id").asc())
        .limit(k)
        .select("video_id", "video_title", "absolute_rank", "age_days")
    )
    numbered = top.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("absolute_rank").desc(), F.col("video_id").asc())),
    )
    return numbered.select(F.col("position").cast("int"), "video_id", "video_title", "absolute_rank", "age_days")


def _rank_summary(ranked: DataFrame, key: str, with_max: bool) -> DataFrame:
    ok = F.col("rank_status") == "ok"
    aggs = [
        F.count(F.lit(1)).alias("videos"),
        F.count_if(ok).alias("ok_videos"),
        F.avg(F.when(ok, F.col("absolute_rank"))).alias("mean_absolute_rank"),
    ]
    if with_max:
        aggs.append(F.max(F.when(ok, F.col("absolute_rank"))).alias("max_absolute_rank"))
    return ranked.groupBy(key).agg(*aggs)


def channel_rank_summary(ranked_latest: DataFrame, channels: DataFrame) -> DataFrame:
    """Per channel id (null ids form one group): videos, ok videos, mean and max absolute rank.

    The title comes from the channel list by exact id; the grouped side is reduced first, so
    the join sees one row per channel on each side and no hot key.
    """
    summary = _rank_summary(ranked_latest, "channel_id", with_max=True)
    titles = channels.select("channel_id", "channel_title")
    return summary.join(titles, "channel_id", "left").select(
        "channel_id", "channel_title", "videos", "ok_videos", "mean_absolute_rank", "max_absolute_rank"
    )


def category_rank_summary(ranked_latest: DataFrame, categories: DataFrame) -> DataFrame:
    """Per stored category code (null forms one group): videos, ok videos and mean absolute rank."""
    summary = _rank_summary(ranked_latest, "video_category_id", with_max=False)
    titles = categories.select(F.col("category_id").alias("video_category_id"), "category_title")
    return summary.join(titles, "video_category_id", "left").select(
        "video_category_id", "category_title", "videos", "ok_videos", "mean_absolute_rank"
    )


# The year-scale bands a channel's videos are counted in, by their first tag.
FRESHNESS_BANDS = [("up1year", 365), ("up2years", 730), ("up3years", 1095)]


def channel_freshness_report(latest: DataFrame, as_of=None) -> DataFrame:
    """Per channel (null ids form one group): latest videos per age band and the share under a year.

    Bands follow the age band of the publication date; videos without one are counted apart.
    Conditional counts keep it one aggregate with a partial step, even for the hottest channel.
    """
    age = age_days(F.col("ts_video_published"), as_of)
    aged = latest.select("channel_id", age.alias("_age"))
    counts = [F.count(F.lit(1)).alias("videos")]
    low = None
    for name, bound in FRESHNESS_BANDS:
        test = F.col("_age") <= bound if low is None else (F.col("_age") > low) & (F.col("_age") <= bound)
        counts.append(F.count_if(test).alias(name))
        low = bound
    counts.append(F.count_if(F.col("_age") > low).alias("over3years"))
    counts.append(F.count_if(F.col("_age").isNull()).alias("no_date"))
    report = aged.groupBy("channel_id").agg(*counts)
    return report.withColumn("fresh_share", (F.col("up1year") / F.col("videos")).cast("double"))


def catalog_cube(latest: DataFrame, as_of=None) -> DataFrame:
    """Videos, channels and views by language, category and age band, with every subtotal.

    Null stands for 'all' of a column; a missing value is the empty string. Videos and views are summed up
    per channel first, so that the cube's eight groupings copy those few rows and not the videos.
    """
    band = age_band(age_days(F.col("ts_video_published"), as_of))
    keys = {"language": F.lower(F.trim("video_language")), "category": F.trim("video_category_id"), "age_band": band}
    by_channel = latest.groupBy(*[F.coalesce(c, F.lit("")).alias(name) for name, c in keys.items()], "channel_id").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("stats_views"), F.lit(0)).alias("seen"))
    return by_channel.cube(*keys).agg(F.sum("n").alias("videos"), F.count_distinct("channel_id").alias("channels"), F.sum("seen").alias("views"))


def channel_view_sketches(latest: DataFrame, accuracy: int = 1000) -> DataFrame:
    """A summary of the view counts of each channel's videos per day of publication (UTC).

    ``sketch`` holds their distribution and merges with others; ``accuracy`` is its size, and 1000 keeps a
    quantile's rank within half a percent. Videos without a date or a view count are left out.
    """
    dated = latest.where(F.col("ts_video_published").isNotNull() & F.col("stats_views").isNotNull())
    day = F.date_from_unix_date(utc_day_number(F.col("ts_video_published")))
    return dated.groupBy("channel_id", day.alias("day")).agg(F.count(F.lit(1)).alias("videos"), F.kll_sketch_agg_bigint("stats_views", accuracy).alias("sketch"))


def channel_view_quantiles(sketches: DataFrame, from_day: date, to_day: date, accuracy: int = 1000) -> DataFrame:
    """What a typical and a top video of each channel earned in views, of those published in a span of days (both included).

    Only the stored summaries are read, whatever the span.
    """
    merged = sketches.where(F.col("day").between(from_day, to_day)).groupBy("channel_id").agg(
        F.sum("videos").alias("videos"), F.kll_merge_agg_bigint("sketch", accuracy).alias("sketch"))
    quantiles = {"median_views": 0.5, "p90_views": 0.9, "p99_views": 0.99}
    return merged.select("channel_id", "videos", *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in quantiles.items()])

"""Tags that videos bear together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from videorank.functions.text import clean_tags
from videorank.operators.skew import look_up


def tag_list(tags: Column) -> Column:
    """The distinct tags of a printed list in order, lower-cased, without spaces and a pair of quotes around them."""
    def bare(part: Column) -> Column:
        part = F.trim(part)
        quoted = (F.length(part) > 1) & F.startswith(part, F.lit("'")) & F.endswith(part, F.lit("'"))
        return F.lower(F.when(quoted, F.substring(part, F.lit(2), F.length(part) - 2)).otherwise(part))

    parts = F.filter(F.transform(F.split(clean_tags(tags), ","), bare), lambda t: t != "")
    return F.array_sort(F.array_distinct(F.coalesce(parts, F.array().cast("array<string>"))))


def tag_pairs(latest: DataFrame, min_videos: int = 5) -> DataFrame:
    """Pairs of tags that at least ``min_videos`` videos bear together, and more than by chance.

    ``lift`` says how many times as often as if the tags were independent. Only tags that enough videos bear
    can form such a pair, so all others are dropped before pairs are made; pairs are counted in every
    task before the shuffle.
    """
    videos = latest.select("video_id", tag_list(F.col("video_tags")).alias("tags")).where(F.size("tags") > 0).checkpoint()
    total = videos.count()
    held = videos.select("video_id", F.explode("tags").alias("tag"))
    counts = held.groupBy("tag").agg(F.count(F.lit(1)).alias("videos")).where(F.col("videos") >= min_videos).checkpoint()
    common = look_up(held, counts, "tag", counts=counts).where(F.col("videos").isNotNull()).groupBy("video_id").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    first = common.select(F.posexplode("tags").alias("at", "tag_a"), "tags")
    both = first.select("tag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("tag_b")).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("videos"))
    found = both.where(F.col("videos") >= min_videos)
    for side in "ab":
        found = found.join(counts.select(F.col("tag").alias(f"tag_{side}"), F.col("videos").alias(f"videos_{side}")), f"tag_{side}")
    exact = F.col("videos").cast("decimal(19,0)") * F.lit(total) > F.col("videos_a").cast("decimal(19,0)") * F.col("videos_b")
    lift = F.col("videos") * F.lit(float(total)) / (F.col("videos_a").cast("double") * F.col("videos_b"))
    return found.where(exact).select("tag_a", "tag_b", "videos", "videos_a", "videos_b", lift.alias("lift"))

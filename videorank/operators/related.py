"""Videos to suggest next to a video, by the topics they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def topic_list(topics: Column) -> Column:
    """The distinct topics of a comma list in order, without surrounding spaces; null and empty lists have none."""
    parts = F.filter(F.transform(F.split(topics, ","), lambda t: F.trim(t)), lambda t: t != "")
    return F.array_sort(F.array_distinct(F.coalesce(parts, F.array().cast("array<string>"))))


def related_videos(scored: DataFrame, k: int = 10) -> DataFrame:
    """For each video up to ``k`` others that share a topic: most shared topics first, then the
    greatest ``absolute_rank``, then the smallest id.

    Videos are never paired within a topic. A video's best partner that shares a set of topics
    is among the best videos that hold this set, so only the first few of each set are candidates.
    A set of topics is extended only while more videos hold it than fit a list; otherwise all of
    its holders are candidates already.
    """
    videos = scored.select("video_id", "absolute_rank", topic_list(F.col("topics")).alias("topics")).where(F.size("topics") > 0)

    def best(of: str, *first: Column) -> Column:
        return F.row_number().over(Window.partitionBy(of).orderBy(*first, F.desc("absolute_rank"), "video_id"))

    # One more than k, as a video can head its own list.
    members = videos.withColumn("place", best("topics")).where(F.col("place") <= k + 1).drop("place").checkpoint()
    held = members.withColumn("last", F.explode(F.sequence(F.lit(0), F.size("topics") - 1)))
    held = held.withColumn("common", F.array(F.col("topics")[F.col("last")]))
    candidates = None
    while True:
        first = held.withColumn("place", best("common")).where(F.col("place") <= k + 2)
        lists = first.groupBy("common").agg(F.collect_list(F.struct("absolute_rank", "video_id", "topics")).alias("holders")).checkpoint()
        found = held.select("topics", "common").distinct().join(lists, "common").select("topics", F.explode("holders").alias("other"))
        candidates = found if candidates is None else candidates.unionByName(found)
        crowded = lists.where(F.size("holders") > k + 1).select("common")
        longer = held.join(crowded, "common", "left_semi").where(F.col("last") < F.size("topics") - 1)
        longer = longer.withColumn("last", F.explode(F.sequence(F.col("last") + 1, F.size("topics") - 1)))
        held = longer.withColumn("common", F.concat("common", F.array(F.col("topics")[F.col("last")]))).checkpoint()
        if held.isEmpty():
            break
    shared = F.size(F.array_intersect("topics", "other.topics")).cast("long")
    rated = candidates.select("topics", shared.alias("shared_topics"), "other.absolute_rank", "other.video_id").distinct()
    rated = rated.withColumn("place", best("topics", F.desc("shared_topics"))).where(F.col("place") <= k + 1)
    lists = rated.groupBy("topics").agg(F.array_sort(F.collect_list(F.struct("place", "video_id", "shared_topics", "absolute_rank"))).alias("others"))
    own = F.slice(F.filter("others", lambda o: o["video_id"] != F.col("video_id")), 1, k)
    return videos.select("video_id", "topics").join(lists, "topics").select("video_id", F.posexplode(own).alias("position", "other")).select(
        "video_id", (F.col("position") + 1).cast("int").alias("position"), F.col("other.video_id").alias("related_id"),
        "other.shared_topics", "other.absolute_rank")

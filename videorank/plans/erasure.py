"""Erasing a channel from the stored tables and the indexer's files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from videorank.operators.skew import look_up
from videorank.plans.index_files import indexed_records
from videorank.sources.shards import write_shards

STORES = ["channels", "videos", "stat_updates", "web_visits", "index"]


def largest_channel(videos: DataFrame) -> str | None:
    """The channel with most distinct videos, ties to the smaller id; None if no video names one."""
    sizes = videos.where("channel_id is not null").groupBy("channel_id").agg(F.count_distinct("video_id").alias("n"))
    first = sizes.orderBy(F.desc("n"), "channel_id").first()
    return first["channel_id"] if first else None


def erase_channel(tables: dict[str, DataFrame], index: str, out: str, channel_id: str | None) -> DataFrame:
    """Write the tables and the index anew under ``out`` without a channel and its videos.

    ``tables`` holds channels, videos, stat_updates and web_visits; ``index`` is a folder of files
    ``video_<n>.dat``. A video that any row assigns to the channel goes with all its rows, snapshots
    and records; page visits stay but no longer name it. The sources aren't touched, so a run that
    stopped is repeated with the same call; the caller then puts the new copies in their place and
    deletes the old ones, with the runs that deliveries keep beside the index.

    Returns ``(store, rows_before, rows_removed, rows_changed, rows_after)`` per table and for the index.
    """
    videos, out = tables["videos"], out.rstrip("/")
    spark = videos.sparkSession
    gone = videos.where(F.col("channel_id") == F.lit(channel_id)).select("video_id").distinct().withColumn("_gone", F.lit(True)).checkpoint()

    def marked(rows: DataFrame) -> DataFrame:
        return look_up(rows, gone, "video_id")

    records = indexed_records(spark, index)
    visits = tables["web_visits"]
    erased = F.when(F.col("_gone").isNull(), F.col("video_id"))
    kept = {
        "channels": tables["channels"].where(~F.col("channel_id").eqNullSafe(F.lit(channel_id)) | F.lit(channel_id is None)),
        "videos": marked(videos).where("_gone is null").drop("_gone"),
        "stat_updates": marked(tables["stat_updates"]).where("_gone is null").drop("_gone"),
        "web_visits": marked(visits).withColumn("video_id", erased).select(visits.columns),
    }
    for name, rows in kept.items():
        rows.write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    write_shards(marked(records).where("_gone is null").select("shard", "record"), f"{out}/index")

    counts = []
    for name in STORES:
        before = records if name == "index" else tables[name]
        after = indexed_records(spark, f"{out}/index") if name == "index" else spark.read.parquet(f"{out}/{name}.parquet")
        named = F.count("video_id") if name == "web_visits" else F.lit(0)
        n, names = before.agg(F.count(F.lit(1)), named).first()
        left, names_left = after.agg(F.count(F.lit(1)), named).first()
        counts.append((name, n, n - left, names - names_left, left))
    return spark.createDataFrame(counts, "store string, rows_before long, rows_removed long, rows_changed long, rows_after long")

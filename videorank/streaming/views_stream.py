"""Which videos gain views fastest, day by day, kept current from the stats feed.

A streaming aggregation keeps each video's last measurement of each day in the state store; a day's
state is given up once no snapshot can be that late any more. Every micro-batch stores the days it
changed under its own ``batch_id``, which a replay after a restart overwrites. The chart needs one row per
video and day, whatever the number of snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from videorank.streaming.stats_stream import store_by_batch

LATEST_ARRIVAL = "11 days"  # snapshots arrive up to ten days after they were measured


def start_day_stream(updates_stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping each video's last measurement of each UTC day current in ``path``."""
    usable = updates_stream.where(F.col("stats_views") >= 0).withWatermark("ts_stats_update", LATEST_ARRIVAL)
    last = usable.groupBy(F.window("ts_stats_update", "1 day").alias("day"), "video_id").agg(
        F.max(F.struct("ts_stats_update", "update_id", "stats_views")).alias("last"))
    changed = last.select(F.date_from_unix_date(F.floor(F.unix_seconds("day.start") / 86_400).cast("int")).alias("day"), "video_id", "last")
    writer = (changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: store_by_batch(batch, path, batch_id)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def rising_videos(spark: SparkSession, path: str, k: int = 100) -> DataFrame:
    """The ``k`` videos of each day that gained most views an hour since their last measurement before the day.

    Reads what the stream has stored in ``path`` so far. ``position`` counts from 1; ties go to the smaller id.
    """
    days = spark.read.parquet(path).groupBy("video_id", "day").agg(F.max("last").alias("last"))
    before = F.lag("last").over(Window.partitionBy("video_id").orderBy("day"))
    compared = days.withColumn("before", before).where("before is not null")
    gained = F.col("last.stats_views") - F.col("before.stats_views")
    micros = F.unix_micros("last.ts_stats_update") - F.unix_micros("before.ts_stats_update")
    # As decimals, because views times microseconds can exceed 64 bits.
    hourly = F.call_function("div", gained.cast("decimal(19,0)") * F.lit(3_600_000_000), micros.cast("decimal(19,0)"))
    rated = compared.select("day", "video_id", gained.alias("gained"), hourly.alias("views_per_hour")).where("views_per_hour >= 1")
    order = Window.partitionBy("day").orderBy(F.desc("views_per_hour"), "video_id")
    return rated.select("day", F.row_number().over(order).alias("position"), "video_id", "gained", "views_per_hour").where(F.col("position") <= k)

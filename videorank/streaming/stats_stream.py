"""Applying the stats feed as a stream.

The feed arrives in ingestion order, with late and repeated snapshots. A streaming aggregation
keeps each video's winning snapshot (latest measurement, ties to the greatest update id) in the
state store; because the winner is a maximum, a late older snapshot or a repeated delivery
cannot change it. Every micro-batch writes the winners it changed under its own ``batch_id``
partition, which a replay after restart overwrites, so progress restored from the checkpoint is
never applied twice. The merged video table is the latest video rows joined to the reduced winners.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from videorank.operators.dedupe import latest_versions
from videorank.operators.ranking import RANK_COLUMNS, rank_videos
from videorank.operators.stats import apply_snapshots, combine_winners, winning_snapshots
from videorank.session import path_exists


def store_by_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its own ``batch_id`` partition; a replay replaces them."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def start_winner_stream(
    updates_stream: DataFrame,
    winners_path: str,
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start keeping each video's winning snapshot current in ``winners_path``.

    Each micro-batch carries, for every video it touched, that video's winner so far (the state's
    maximum). ``on_batch(winners, batch_id)`` runs after they are stored, for work that follows the
    changed videos, such as re-ranking them; it must be safe to repeat for the same batch id.
    """
    winners = winning_snapshots(updates_stream)

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        store_by_batch(batch, winners_path, batch_id)
        if on_batch is not None:
            on_batch(batch, batch_id)

    writer = (
        winners.writeStream.outputMode("update")
        .foreachBatch(store_batch)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_winners(spark: SparkSession, winners_path: str) -> DataFrame:
    """All winners stored so far, reduced to one per video."""
    return combine_winners(spark.read.parquet(winners_path).drop("batch_id"))


def merged_from_winners(latest_videos: DataFrame, winners_path: str) -> DataFrame:
    """The merged video table: latest video rows with the stored winning snapshots applied."""
    return apply_snapshots(latest_videos, read_winners(latest_videos.sparkSession, winners_path))


def follow_changes(latest_videos: DataFrame, store_path: str,
                   finish: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A per-batch step that refreshes the videos whose winning snapshot just changed.

    The batch's winners are applied to those videos' latest rows (an inner join, so only they are
    touched), ``finish`` turns the merged rows into what is kept (the rows themselves, their
    ranks, ...), and the result is stored under the batch id in ``store_path``.
    """

    def step(batch_winners: DataFrame, batch_id: int) -> None:
        merged = apply_snapshots(latest_videos, batch_winners, how="inner")
        store_by_batch(finish(merged), store_path, batch_id)

    return step


def current_rows(latest_videos: DataFrame, store_path: str | None,
                 finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every video's current row: the newest one the stream stored for it, else ``finish`` of its
    latest row with no snapshot applied."""
    base = finish(latest_videos.withColumn("updated", F.lit(False)))
    if store_path is None or not path_exists(latest_videos.sparkSession, store_path):
        return base
    stored = latest_videos.sparkSession.read.parquet(store_path)
    newest = latest_versions(stored, "video_id", "batch_id").drop("batch_id")
    untouched = base.join(newest.select("video_id"), "video_id", "left_anti")
    return newest.select(*base.columns).unionByName(untouched)


def _ranks(as_of, seed: int) -> Callable[[DataFrame], DataFrame]:
    return lambda merged: rank_videos(merged, as_of, seed).select("video_id", *RANK_COLUMNS)


def rerank_changed(latest_videos: DataFrame, ranks_path: str, as_of, seed: int = 0) -> Callable[[DataFrame, int], None]:
    """A per-batch step that re-ranks the videos whose counters the batch changed."""
    return follow_changes(latest_videos, ranks_path, _ranks(as_of, seed))


def current_ranks(latest_videos: DataFrame, ranks_path: str | None, as_of, seed: int = 0) -> DataFrame:
    """Every video's current rank: its newest re-rank from the stream, else its rank before any snapshot."""
    return current_rows(latest_videos, ranks_path, _ranks(as_of, seed))


def merge_changed(latest_videos: DataFrame, merged_path: str) -> Callable[[DataFrame, int], None]:
    """A per-batch step that stores the merged rows of the videos the batch changed."""
    return follow_changes(latest_videos, merged_path, lambda merged: merged)


def current_merged(latest_videos: DataFrame, merged_path: str | None) -> DataFrame:
    """The merged video table as the stream has kept it: every video with ``updated``."""
    return current_rows(latest_videos, merged_path, lambda merged: merged)

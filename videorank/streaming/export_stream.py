"""Exporting videos that arrive as a stream.

Each micro-batch is ranked and rendered exactly as the batch export does (``as_of`` is a fixed
parameter, never the clock) and its records are added to the partitioned shards as
``shard=<n>/run_id=batch-<b>/part-*``. A batch replaced on replay overwrites only its own
folders, and its manifest entry is keyed by the batch id, so a restart from the
checkpoint neither loses nor doubles records.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from videorank.plans.export import export_params, videos_to_records
from videorank.sources.shards import publish_shards, stage_shards


def start_export_stream(
    videos_stream: DataFrame,
    path: str,
    checkpoint: str,
    as_of: date | str,
    seed: int = 0,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the streaming export from ``videos_stream`` into the shards at ``path``.

    ``available_now`` processes everything that has arrived and stops; otherwise the query keeps
    running with the default micro-batch trigger.
    """
    if as_of is None:
        raise ValueError("a streaming export needs a fixed as_of date")
    params = export_params(as_of, seed, "partitioned", source="stream")

    def export_batch(batch: DataFrame, batch_id: int) -> None:
        records = videos_to_records(batch, as_of, seed).select("shard", "record")
        observations = stage_shards(records, path, "partitioned", "append", run_id=f"batch-{batch_id}")
        publish_shards(batch.sparkSession, observations, path, "partitioned", params, run_id=f"batch-{batch_id}")

    writer = videos_stream.writeStream.foreachBatch(export_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

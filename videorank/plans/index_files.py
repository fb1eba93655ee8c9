"""Keeping the indexer's files current: deliveries, compaction and the drift between exports.

The files ``video_<n>.dat`` don't tell which run wrote a record. So the first delivery to a location
copies their records to Parquet under ``_runs``, and each later run adds its own. The files are made
from those runs beside the old ones and moved into place one by one. A run counts once the manifest
lists it, which comes last: after a stop the same call starts anew from the finished runs, and no
record is lost or doubled.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from videorank.operators.dedupe import dedupe_videos
from videorank.operators.reports import all_shards, fill_missing
from videorank.operators.stats import apply_snapshots, winning_snapshots
from videorank.plans.export import RECORD_INPUTS, export_latest_videos, ranking_date, videos_to_records
from videorank.schema import STAT_COUNTERS
from videorank.sources.shards import RECORD_SEPARATOR, manifest, record_run, replace_shard_files, shard_totals, write_shards
from videorank.session import path_exists

RECORD_START = "video_id="
KEPT, WHOLE = "kept-", "-whole"  # names of runs stored under _runs; a whole one replaces those before it


def indexed_records(spark: SparkSession, path: str) -> DataFrame:
    """``(video_id, shard, record)`` of the files ``video_<n>.dat`` at ``path``.

    A record ends where a blank line and the next one's id line follow, so that titles may hold
    blank lines.
    """
    pieces = spark.read.option("lineSep", RECORD_SEPARATOR + RECORD_START).text(f"{path.rstrip('/')}/video_*.dat")
    record = F.concat(F.lit(RECORD_START), F.regexp_replace("value", rf"^{RECORD_START}|\n+$", ""))
    shard = F.regexp_extract("_metadata.file_name", r"^video_(\d+)\.dat$", 1).cast("int")
    pieces = pieces.select(shard.alias("shard"), record.alias("record"))
    video_id = F.substring_index(F.substring("record", len(RECORD_START) + 1, 1 << 30), "\nvideo_title=", 1)
    return pieces.select(video_id.alias("video_id"), "shard", "record")


def due_updates(videos: DataFrame, updates: DataFrame, since: datetime | str, as_of: date | str | None = None, seed: int = 0) -> DataFrame:
    """A record for each video whose metadata (``new_data``) or counters (``new_stats``) changed after ``since``.

    Counters count as changed if the snapshot that applies arrived after ``since``, whenever it was measured.
    """
    since = F.lit(since).cast("timestamp")
    latest = dedupe_videos(videos.select(*dict.fromkeys(["ts_data_update", "ts_stats_update", *RECORD_INPUTS, *STAT_COUNTERS])))
    winners = winning_snapshots(updates, "ts_ingested")
    arrived = winners.select("video_id", (F.col("winner.ts_ingested") > since).alias("arrived"))
    merged = apply_snapshots(latest, winners).join(arrived, "video_id", "left")
    merged = merged.withColumn("new_data", F.col("ts_data_update") > since).withColumn("new_stats", F.col("updated") & F.coalesce("arrived", F.lit(False)))
    due = videos_to_records(merged.where("new_data or new_stats"), as_of, seed)
    return due.select("video_id", "new_data", "new_stats", "absolute_rank", "shard", "record")


def deliver_updates(videos: DataFrame, updates: DataFrame, path: str, since: datetime | str, as_of: date | str | None = None,
                    seed: int = 0) -> DataFrame:
    """Append the records of :func:`due_updates` to the indexer's files at ``path``; returns those rows.

    Missing files are created, and the records that the files hold stay.
    """
    spark = videos.sparkSession
    as_of = ranking_date(spark, as_of)
    runs = _finished_runs(spark, path)
    run = _store(due_updates(videos, updates, since, as_of, seed), path, len(runs) and _number(runs[-1]) + 1)
    new = _records(spark, path, [run])
    _publish(spark, path, [*runs, run], run, new.select("shard"), {"job": "deliver_updates", "as_of": as_of, "seed": seed, "since": since})
    return new.drop("run")


def compact_index(spark: SparkSession, path: str) -> DataFrame:
    """Keep each video's record of the latest run that wrote one, unchanged and in its shard.

    Returns ``(shard, records_before, records_removed, records_after)``. Every file is replaced by
    its compacted form in one step; whichever forms a stop leaves, they hold all current records.
    """
    runs = _finished_runs(spark, path)
    if not runs:
        raise FileNotFoundError(f"no finished export at {path}")
    held = _records(spark, path, runs)
    run = _store(_latest_records(spark, path, runs), path, _number(runs[-1]) + 1, WHOLE)
    kept = _records(spark, path, [run])
    counts = held.select("shard", F.lit(1).alias("before"), F.lit(0).alias("after")).unionByName(
        kept.select("shard", F.lit(0).alias("before"), F.lit(1).alias("after")))
    counts = counts.groupBy("shard").agg(F.sum("before").alias("records_before"), F.sum("after").alias("records_after")).checkpoint()
    _publish(spark, path, [run], run, counts.where("records_before <> records_after").select("shard"), {"job": "compact_index"})
    counts = fill_missing(counts, all_shards(spark), "shard", ["records_before", "records_after"])
    return counts.select("shard", "records_before", (F.col("records_before") - F.col("records_after")).alias("records_removed"), "records_after")


def replace_export(videos: DataFrame, path: str, as_of: date | str | None = None, seed: int = 0) -> DataFrame:
    """Export the latest version of each video over the export at ``path``, and tell how the shards changed.

    Returns ``(shard, records_before, records_added, records_removed, records_after)``. A record is
    known by its video; one that changes its shard leaves the old and enters the new one.
    """
    spark = videos.sparkSession
    none = spark.createDataFrame([], "video_id string, shard int")
    before = indexed_records(spark, path).select("video_id", "shard") if manifest(spark, path) is not None else none
    before = before.checkpoint()  # its files are about to be replaced
    export_latest_videos(videos, path, as_of, seed)
    after = indexed_records(spark, path).select("video_id", "shard")
    both = before.withColumn("old", F.lit(True)).unionByName(after.withColumn("old", F.lit(False)))
    both = both.groupBy("shard", "video_id").agg(F.bool_or("old").alias("was"), F.bool_or(~F.col("old")).alias("stays"))
    measures = {"records_before": F.col("was"), "records_added": ~F.col("was"), "records_removed": ~F.col("stays"), "records_after": F.col("stays")}
    counts = both.groupBy("shard").agg(*[F.count_if(c).alias(name) for name, c in measures.items()])
    return fill_missing(counts, all_shards(spark), "shard", list(measures))


def _number(run: str) -> int:
    return int(run.removeprefix(KEPT).removesuffix(WHOLE))


def _store(records: DataFrame, path: str, number: int, kind: str = "") -> str:
    run = f"{KEPT}{number:06d}{kind}"
    stored = records.write.mode("overwrite").option("compression", "zstd")  # replaces what a stopped run left
    stored.parquet(f"{path.rstrip('/')}/_runs/{run}")
    return run


def _records(spark: SparkSession, path: str, runs: list[str]) -> DataFrame:
    """The stored records of ``runs``, with the number of their ``run``."""
    parts = [spark.read.parquet(f"{path.rstrip('/')}/_runs/{run}").withColumn("run", F.lit(_number(run))) for run in runs]
    if len(parts) == 1:
        return parts[0]
    whole = parts[0].select("video_id", "shard", "record", "run")
    for part in parts[1:]:
        whole = whole.unionByName(part.select(whole.columns))
    return whole


def _latest_records(spark: SparkSession, path: str, runs: list[str]) -> DataFrame:
    """Each video's record of the latest of ``runs`` that holds one.

    A delivery has a video once. So the last one's records stay as they are, and only earlier records are shuffled.
    """
    *earlier, last = runs
    older, newer = _records(spark, path, earlier or runs), _records(spark, path, [last]).select("video_id", "shard", "record")
    if earlier:
        older = older.join(newer.select("video_id"), "video_id", "left_anti")
    latest = older.groupBy("video_id").agg(F.max(F.struct("run", "shard", "record")).alias("last")).select("video_id", "last.shard", "last.record")
    return latest.unionByName(newer) if earlier else latest


def _finished_runs(spark: SparkSession, path: str) -> list[str]:
    """The runs that the files are made of, oldest first. Files of a plain export are stored as the first one."""
    done = manifest(spark, path)
    if done is None:
        return []
    runs = sorted(r["run_id"] for r in done.where(F.col("run_id").startswith(KEPT)).select("run_id").distinct().collect())
    if not runs:
        if not path_exists(spark, f"{path.rstrip('/')}/video_0.dat"):
            raise ValueError(f"{path} holds no files video_<n>.dat")
        runs = [_store(indexed_records(spark, path), path, 0, WHOLE)]
        record_run(spark, path, runs[0], {"job": "store_records"}, {0: (0, 0)})
    return runs[max((i for i, run in enumerate(runs) if run.endswith(WHOLE)), default=0):]


def _publish(spark: SparkSession, path: str, runs: list[str], run: str, touched: DataFrame, params: dict) -> None:
    """Make the files of the ``touched`` shards from the records of ``runs``, and enter ``run`` in the manifest."""
    shards = {r["shard"] for r in touched.distinct().collect()}  # 201 at most
    staged = f"{path.rstrip('/')}/_staged/{run}-{uuid.uuid4().hex}"
    records = _records(spark, path, runs).where(F.col("shard").isin(*shards) if shards else F.lit(False))
    sizes = {r["shard"]: (r["records"], r["bytes"]) for r in write_shards(records.select("shard", "record"), staged).collect()}
    held = {} if manifest(spark, path) is None else {r["shard"]: (r["records"], r["bytes"]) for r in shard_totals(spark, path).collect()}
    replace_shard_files(spark, staged, path, shards)
    changes = {n: tuple(new - old for new, old in zip(sizes[n], held.get(n, (0, 0)), strict=True)) for n in shards}
    record_run(spark, path, run, params, changes or {0: (0, 0)})

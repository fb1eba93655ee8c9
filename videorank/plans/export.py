"""The export: rank, render and route every video row, then write the rank shards.

Scan, rank and render are one code-generated stage; the only shuffle is the exchange on the
shard in front of the writers, and no record passes through the Spark driver.
"""

from __future__ import annotations

import hashlib
import json
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from videorank.operators.dedupe import dedupe_videos
from videorank.operators.quality import unrankable_rows
from videorank.operators.ranking import rank_videos
from videorank.operators.records import RECORD_DEFAULTS, render_records
from videorank.operators.reports import all_shards, fill_missing
from videorank.operators.routing import ranked_shard, route_records
from videorank.schema import SHARD_COUNT, VIDEO_COLUMNS
from videorank.sources.shards import (
    is_complete,
    manifest,
    shard_totals,
    write_shards,
)


# What a record is made from; selecting these first keeps scans and shuffles narrow.
RECORD_INPUTS = [name for name, _ in RECORD_DEFAULTS]


def ranking_date(spark: SparkSession, as_of: date | str | None) -> date | str:
    """``as_of``, or today in the session's time zone, resolved once for a whole run."""
    return as_of if as_of is not None else spark.range(1).select(F.current_date()).first()[0]


def input_identity(df: DataFrame) -> str:
    """A checksum over the names, lengths and modification times of the files behind ``df``.

    Each folder is listed once. Data without files, such as rows made in memory, gives one value.
    """
    files = df.inputFiles()
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    seen = []
    for folder in sorted({file.rpartition("/")[0] for file in files}):
        parent = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(folder))
        for status in parent.getFileSystem(conf).listStatus(parent):
            seen.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    read = {file.rpartition("/")[2] for file in files}
    own = sorted(line for line in seen if line.rsplit(" ", 2)[0].rpartition("/")[2] in read)
    return hashlib.sha256("\n".join(own).encode()).hexdigest()


def export_params(as_of, seed: int, layout: str, job: str = "export_videos", **extra) -> dict:
    """What identifies an export run, stored with its manifest to recognise a finished rerun."""
    return {"as_of": str(as_of), "seed": seed, "layout": layout, "job": job, **extra}


def videos_to_records(videos: DataFrame, as_of: date | str | None = None, seed: int = 0,
                      safe_lines: bool = False) -> DataFrame:
    """Ranked, rendered and routed rows: every input column plus rank columns, ``record``, ``shard``.

    The shard is the one the indexer's writer reads back from the record (:func:`route_records`),
    computed from the leading fields and the rank rather than by scanning the whole record.
    """
    rendered = render_records(rank_videos(videos, as_of, seed), safe_lines)
    if safe_lines:
        return route_records(rendered)
    return rendered.withColumn("shard", ranked_shard())


def _per_shard(counts: DataFrame, spark: SparkSession) -> DataFrame:
    return fill_missing(counts.select("shard", "records"), all_shards(spark), "shard", ["records"])


def export_videos(
    videos: DataFrame,
    path: str,
    as_of: date | str | None = None,
    seed: int = 0,
    layout: str = "flat",
    mode: str = "overwrite",
    job: str = "export_videos",
) -> DataFrame:
    """Export every row (repeats included) to the rank shards at ``path``; return records per shard.

    Each record goes to the shard read back from its text, as the indexer's writer routes it.
    The default ``overwrite`` replaces the previous export entirely.
    """
    as_of = ranking_date(videos.sparkSession, as_of)
    records = videos_to_records(videos, as_of, seed).select("shard", "record")
    counts = write_shards(records, path, layout, mode, export_params(as_of, seed, layout, job, source=input_identity(videos)))
    return counts.select("shard", "records")


def export_latest_videos(videos: DataFrame, path: str, as_of=None, seed: int = 0, layout: str = "flat") -> DataFrame:
    """Export one record per video, from its latest crawled version."""
    latest = dedupe_videos(videos.select("ts_data_update", *RECORD_INPUTS))
    return export_videos(latest, path, as_of, seed, layout, job="export_latest_videos")


def append_export(videos: DataFrame, path: str, as_of=None, seed: int = 0) -> DataFrame:
    """Add a run's records to the partitioned shards at ``path``, keeping what they hold.

    Returns ``(shard, records_before, records_added, records_after)``.
    """
    spark = videos.sparkSession
    held = manifest(spark, path)
    if held is not None:
        layouts = {json.loads(r["params"] or "{}").get("layout") for r in held.select("params").distinct().collect()}
        if layouts - {"partitioned", None}:
            raise ValueError(f"{path} holds a flat export; appends need the partitioned layout")
    before = _per_shard(shard_totals(spark, path).select("shard", "records"), spark) if held is not None else None
    as_of = ranking_date(spark, as_of)
    records = videos_to_records(videos, as_of, seed).select("shard", "record")
    added = write_shards(records, path, "partitioned", "append", export_params(as_of, seed, "partitioned"))
    added = _per_shard(added, spark).withColumnRenamed("records", "records_added")
    if before is None:
        before = _per_shard(spark.createDataFrame([], "shard int, records bigint"), spark)
    before = before.withColumnRenamed("records", "records_before")
    return before.join(added, "shard").select(
        "shard",
        "records_before",
        "records_added",
        (F.col("records_before") + F.col("records_added")).alias("records_after"),
    )


def export_changed_since(videos: DataFrame, path: str, since: datetime | str, as_of=None, seed: int = 0) -> DataFrame:
    """Append records for the videos whose latest version changed after ``since``.

    Returns ``(shard, records)`` added by this increment; shards it does not touch keep their content.
    A video's latest version is later than ``since`` exactly if any of its versions is, so older rows
    are left out by the scan.
    """
    since_col = F.lit(since).cast("timestamp") if isinstance(since, str) else F.lit(since)
    changed = dedupe_videos(videos.select("ts_data_update", *RECORD_INPUTS).where(F.col("ts_data_update") > since_col))
    appended = append_export(changed, path, as_of, seed)
    return appended.select("shard", F.col("records_added").alias("records"))


def resume_export(videos: DataFrame, path: str, as_of=None, seed: int = 0, layout: str = "flat") -> DataFrame:
    """Finish an export at ``path`` so that the result equals one uninterrupted run.

    A finished run with the same parameters over the same input files is kept as it is. Anything else
    at ``path`` (a run that stopped before its manifest was written, or another export) is replaced by a
    full overwrite, so no record is lost or doubled and partial output is never taken as done.
    """
    spark = videos.sparkSession
    as_of = ranking_date(spark, as_of)
    params = export_params(as_of, seed, layout, source=input_identity(videos))
    if is_complete(spark, path, params):
        done = manifest(spark, path).where(F.col("params") == json.dumps(params, sort_keys=True, default=str))
        return _per_shard(done.groupBy("shard").agg(F.max("records").alias("records")), spark)
    return export_videos(videos, path, as_of, seed, layout)


def refresh_shards(records: DataFrame, path: str, mode: str = "overwrite", params: dict | None = None) -> DataFrame:
    """Write routed records to partitioned shards in ``mode``; return what each shard then holds."""
    spark = records.sparkSession
    write_shards(records.select("shard", "record"), path, "partitioned", mode, params)
    return _per_shard(shard_totals(spark, path).select("shard", "records"), spark)


def quarantine_unrankable(scored: DataFrame, path: str) -> DataFrame:
    """Write the rows that take a ranking fallback, with all their columns and ``rank_status``.

    Returns the quarantined rows read back from ``path``. The export is not filtered: it still
    ranks and writes every row.
    """
    unrankable_rows(scored).select(*VIDEO_COLUMNS, "rank_status").write.mode("overwrite").parquet(path)
    return scored.sparkSession.read.parquet(path)


__all__ = [
    "SHARD_COUNT",
    "append_export",
    "export_changed_since",
    "export_latest_videos",
    "export_params",
    "export_videos",
    "quarantine_unrankable",
    "refresh_shards",
    "resume_export",
    "videos_to_records",
]

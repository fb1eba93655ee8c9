"""The rank shards: writing records to them, reading them back, and their manifest.

Two layouts:

* ``flat`` – exactly one file per shard, ``video_<n>.dat`` for n in 0..200, empty ones included,
  as the search indexer expects. Overwrite only. Where the file system concatenates files as a
  metadata operation (HDFS), shards are written in parallel, a hot shard split over several
  tasks, and each shard's parts are then concatenated into its file. Elsewhere each shard is
  written by one task and its file renamed into place (at most 201 metadata operations).
* ``partitioned`` – ``shard=<n>/run_id=<id>/part-*`` folders, every one of the 201 shards present.
  Hot shards are split over several tasks by adaptive rebalancing, and runs can be appended. Each
  run has its own folders, so files of a run that stopped are never read or counted.

Every record is written followed by a blank line (record, LF, LF) in UTF-8. Per-shard record
counts are observed while the files are written, in the same single pass, and the bytes are the
written file sizes; both go into a small JSON manifest under ``_manifest``, one file per run,
moved into place in one step. It is written last, so an output without one for a run is a run that
did not finish.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from videorank.schema import SHARD_COUNT
from videorank.session import path_exists

RECORD_SEPARATOR = "\n\n"
MANIFEST_DIR = "_manifest"
LAYOUTS = ("flat", "partitioned")

# One manifest row per shard and finished run; runs are stored as ``_manifest/run_id=<id>``.
RUN_SCHEMA = T.StructType(
    [
        T.StructField("params", T.StringType(), True),
        T.StructField("shard", T.IntegerType(), False),
        T.StructField("records", T.LongType(), False),
        T.StructField("bytes", T.LongType(), False),
    ]
)
MANIFEST_SCHEMA = T.StructType([*RUN_SCHEMA.fields, T.StructField("run_id", T.StringType(), False)])


def flat_shard_name(shard: int) -> str:
    return f"video_{shard}.dat"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm, hpath


def _path(jvm, parent, child: str):
    return jvm.org.apache.hadoop.fs.Path(parent, child)


# File systems whose concat joins files by moving blocks, without copying data.
CONCAT_SCHEMES = ("hdfs", "viewfs")


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """True when the file system at ``path`` concatenates files without copying them."""
    fs, _, _ = _hadoop(spark, path)
    try:
        return fs.getScheme() in CONCAT_SCHEMES
    except Exception:
        return False


def _hadoop_concat(spark: SparkSession):
    """``concat(fs, target, sources)`` through the Hadoop API (sources appended to target in order)."""
    gateway = spark.sparkContext._gateway
    jvm = spark.sparkContext._jvm

    def concat(fs, target, sources) -> None:
        array = gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(sources))
        for i, source in enumerate(sources):
            array[i] = source
        fs.concat(target, array)

    return concat


# Per-shard counts are observed in groups: one aggregate per shard, a few dozen per observed node,
# which keeps each node's generated code small.
METRICS_PER_NODE = 67

PARALLEL_CALLS = 16  # file system calls under way at once while a run is finished


def _observe_counts(data: DataFrame, shard_count: int) -> tuple[DataFrame, list[Observation]]:
    """Attach exact per-shard record counts to ``data``, collected as it is written."""
    observations = []
    for start in range(0, shard_count, METRICS_PER_NODE):
        observation = Observation(f"shards-{uuid.uuid4().hex}")
        metrics = [
            F.count_if(F.col("shard") == n).alias(f"records_{n}")
            for n in range(start, min(start + METRICS_PER_NODE, shard_count))
        ]
        if start == 0:
            metrics.append(F.count(F.lit(1)).alias("records"))
        data = data.observe(observation, *metrics)
        observations.append(observation)
    return data, observations


def stage_shards(
    records: DataFrame,
    path: str,
    layout: str = "flat",
    mode: str = "overwrite",
    shard_count: int = SHARD_COUNT,
    run_id: str | None = None,
    split_hot_shards: bool | None = None,
) -> list[Observation]:
    """Write the records of ``records`` (columns ``shard``, ``record``) as Spark part files.

    This is the distributed step of :func:`write_shards`; the output is not complete until
    :func:`publish_shards` has run. Returns the observations holding per-shard counts. They are
    taken in the writing stage itself, where a retried task's update is counted once.

    In the partitioned layout the files go to the folders of ``run_id``; in ``append`` mode what those
    held (from an earlier attempt at the same run) is replaced and all other runs stay.

    ``split_hot_shards`` lets the flat layout spread a shard over several tasks; by default it does
    so exactly where the file system can concatenate the parts afterwards.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    if layout == "flat" and mode != "overwrite":
        raise ValueError("the flat layout holds one file per shard and can only be overwritten")
    data = records.select(F.col("shard").cast("int").alias("shard"), F.col("record"))
    if layout == "flat" and split_hot_shards is None:
        split_hot_shards = can_concatenate(records.sparkSession, path)
    if layout == "flat" and not split_hot_shards:
        # The shard is its task's number: each shard ends up as one part file, and no two share a task.
        data = data.repartitionById(shard_count, F.col("shard"))
    else:
        # Adaptive rebalancing splits a hot shard over several tasks and packs small ones together.
        data = data.hint("rebalance", "shard")
    data, observations = _observe_counts(data.sortWithinPartitions("shard"), shard_count)
    folders = ["shard"]
    if layout == "partitioned":
        data, folders = data.withColumn("run_id", F.lit(run_id or new_run_id())), ["shard", "run_id"]
    (
        data.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if mode == "append" else "static")
        .partitionBy(*folders)
        .option("lineSep", RECORD_SEPARATOR)
        .option("maxRecordsPerFile", 0)
        .text(path)
    )
    return observations


def new_run_id() -> str:
    return f"run-{uuid.uuid4().hex}"


def _record_counts(observations: list[Observation], shard_count: int) -> dict[int, int]:
    got: dict = {}
    for observation in observations:
        got.update(observation.get)
    counts = {n: int(got.get(f"records_{n}") or 0) for n in range(shard_count)}
    if sum(counts.values()) != int(got.get("records") or 0):
        raise RuntimeError("shard numbers outside 0..n-1 reached the writer")
    return counts


def _is_data_file(name: str) -> bool:
    return not (name.startswith("_") or name.startswith("."))


def _data_bytes(fs, folder) -> int:
    """Total length of the data files under ``folder`` (checksum and marker files excluded)."""
    total = 0
    if not fs.exists(folder):
        return 0
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if not _is_data_file(name):
            continue
        total += _data_bytes(fs, status.getPath()) if status.isDirectory() else int(status.getLen())
    return total


def _finish_flat(spark: SparkSession, path: str, shard_count: int, concat=None) -> dict[int, int]:
    """Move each ``shard=<n>`` part file to ``video_<n>.dat`` (concatenating a shard written in
    several parts), create the empty shards, and return the byte size of every shard file."""
    fs, jvm, root = _hadoop(spark, path)
    if concat is None and can_concatenate(spark, path):
        concat = _hadoop_concat(spark)
    found = fs.globStatus(_path(jvm, root, "shard=*/part-*")) or []
    parts: dict[int, list] = {}
    for status in found:
        shard = int(status.getPath().getParent().getName().split("=", 1)[1])
        parts.setdefault(shard, []).append(status)
    def finish(n: int) -> int:
        target = _path(jvm, root, flat_shard_name(n))
        files = sorted(parts.get(n, []), key=lambda st: st.getPath().getName())
        if len(files) > 1 and concat is None:
            raise RuntimeError(f"shard {n} was written as {len(files)} files; expected one")
        if not files:
            fs.create(target, True).close()
            return 0
        if not fs.rename(files[0].getPath(), target):
            raise RuntimeError(f"could not move {files[0].getPath()} to {target}")
        if len(files) > 1:
            concat(fs, target, [st.getPath() for st in files[1:]])
        size = sum(int(st.getLen()) for st in files)
        # The folder was made by this run's write and holds no data once its file has moved.
        fs.delete(files[0].getPath().getParent(), True)
        return size

    with ThreadPoolExecutor(PARALLEL_CALLS) as pool:  # on object stores each move copies the data
        return dict(enumerate(pool.map(finish, range(shard_count))))


def _partitioned_sizes(spark: SparkSession, path: str, run_id: str, shard_count: int) -> dict[int, int]:
    """Create any missing shard folder (so all exist) and return the bytes of ``run_id`` in each one."""
    fs, jvm, root = _hadoop(spark, path)

    def finish(n: int) -> int:
        folder = _path(jvm, root, f"shard={n}")
        fs.mkdirs(folder)
        return _data_bytes(fs, _path(jvm, folder, f"run_id={run_id}"))

    with ThreadPoolExecutor(PARALLEL_CALLS) as pool:
        return dict(enumerate(pool.map(finish, range(shard_count))))


def replace_shard_files(spark: SparkSession, source: str, path: str, shards: set[int]) -> None:
    """Move the files of ``shards`` from ``source`` over those at ``path``, each in one step.

    Shards that ``path`` lacks are moved as well, so that all exist afterwards.
    """
    fs, jvm, root = _hadoop(spark, path)
    fs.mkdirs(root)
    new = fs.resolvePath(_hadoop(spark, source)[2])
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(root.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    kinds = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(kinds, 1)
    options[0] = kinds.OVERWRITE

    def move(n: int) -> None:
        target = _path(jvm, root, flat_shard_name(n))
        if n in shards or not fs.exists(target):
            files.rename(_path(jvm, new, flat_shard_name(n)), fs.makeQualified(target), options)

    with ThreadPoolExecutor(PARALLEL_CALLS) as pool:
        list(pool.map(move, range(SHARD_COUNT)))


def record_run(spark: SparkSession, path: str, run_id: str, params: dict, changes: dict[int, tuple[int, int]]) -> None:
    """Enter a finished run in the manifest: the records and bytes it added to each shard, or took away."""
    text = json.dumps(params, sort_keys=True, default=str)
    lines = "".join(json.dumps({"params": text, "shard": n, "records": r, "bytes": b}) + "\n" for n, (r, b) in sorted(changes.items()))
    _write_small_file(spark, f"{path.rstrip('/')}/{MANIFEST_DIR}/run_id={run_id}", "manifest.json", lines)


def _write_small_file(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small metadata file under a hidden name, then rename it into place in one step."""
    fs, jvm, root = _hadoop(spark, folder)
    fs.mkdirs(root)
    hidden = _path(jvm, root, f".{name}.{uuid.uuid4().hex}")
    out = fs.create(hidden, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    target = _path(jvm, root, name)
    if fs.exists(target):
        # Left by an earlier attempt of the same run id (a replayed micro-batch); this run replaces it.
        fs.delete(target, False)
    if not fs.rename(hidden, target):
        raise RuntimeError(f"could not move {hidden} to {target}")


def publish_shards(
    spark: SparkSession,
    observations: list[Observation],
    path: str,
    layout: str = "flat",
    params: dict | None = None,
    run_id: str | None = None,
    shard_count: int = SHARD_COUNT,
) -> str:
    """Finish a staged write: put files in place, then record the run in the manifest.

    Record counts come from the observation taken while writing, bytes from the files of this run
    alone (the separator counted), so the work doesn't grow with earlier runs. Returns the run id under which the counts were recorded.
    """
    counts = _record_counts(observations, shard_count)
    run_id = run_id or new_run_id()
    if layout == "flat":
        sizes = _finish_flat(spark, path, shard_count)
    else:
        sizes = _partitioned_sizes(spark, path, run_id, shard_count)
    record_run(spark, path, run_id, params or {}, {n: (counts.get(n, 0), sizes.get(n, 0)) for n in range(shard_count)})
    return run_id


def write_shards(
    records: DataFrame,
    path: str,
    layout: str = "flat",
    mode: str = "overwrite",
    params: dict | None = None,
    shard_count: int = SHARD_COUNT,
    split_hot_shards: bool | None = None,
) -> DataFrame:
    """Write each record to its shard and return ``(shard, records, bytes)`` for this run.

    ``overwrite`` replaces everything earlier at ``path`` (no stale shard survives); ``append``
    (partitioned layout) adds this run's records next to what the shards already hold.
    """
    spark = records.sparkSession
    run_id = new_run_id()
    observations = stage_shards(records, path, layout, mode, shard_count, run_id, split_hot_shards)
    publish_shards(spark, observations, path, layout, params, run_id, shard_count)
    return run_counts(spark, path, run_id)


def manifest(spark: SparkSession, path: str) -> DataFrame | None:
    """The manifest of the shards at ``path``, or ``None`` when no run has finished there."""
    if not path_exists(spark, f"{path.rstrip('/')}/{MANIFEST_DIR}"):
        return None
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{path.rstrip('/')}/{MANIFEST_DIR}")


def is_complete(spark: SparkSession, path: str, params: dict | None = None) -> bool:
    """True when a finished run is recorded at ``path`` (with ``params``, when given)."""
    m = manifest(spark, path)
    if m is None:
        return False
    if params is not None:
        m = m.where(F.col("params") == json.dumps(params, sort_keys=True, default=str))
    return bool(m.limit(1).count())


def run_counts(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    m = manifest(spark, path)
    return m.where(F.col("run_id") == run_id).select("shard", "records", "bytes")


def shard_totals(spark: SparkSession, path: str) -> DataFrame:
    """``(shard, records, bytes)`` the shards hold over all finished runs, zero rows for none."""
    m = manifest(spark, path)
    if m is None:
        raise FileNotFoundError(f"no finished export at {path}")
    return m.groupBy("shard").agg(
        F.sum("records").cast("bigint").alias("records"), F.sum("bytes").cast("bigint").alias("bytes")
    )


def read_shards(spark: SparkSession, path: str, layout: str = "flat") -> DataFrame:
    """Read exported shards back as ``(shard, record)``, one row per non-empty blank-line piece.

    A record that itself holds a blank line comes back in several pieces; records rendered with
    safe framing come back one to one. Output without a finished run is refused, and files of runs
    that didn't finish are passed over.
    """
    finished = manifest(spark, path)
    if finished is None:
        raise FileNotFoundError(f"no finished export at {path}")
    reader = spark.read.option("lineSep", RECORD_SEPARATOR)
    if layout == "flat":
        df = reader.text(f"{path.rstrip('/')}/video_*.dat")
        shard = F.regexp_extract(F.col("_metadata.file_name"), r"^video_(\d+)\.dat$", 1).cast("int")
    elif layout == "partitioned":
        df = reader.schema("value string, shard int, run_id string").text(path)
        df = df.join(finished.select("run_id").distinct(), "run_id", "left_semi")
        shard = F.col("shard")
    else:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    return df.select(shard.alias("shard"), F.col("value").alias("record")).where(F.col("record") != "")

"""Reading the video table and its neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from videorank.schema import USED_COLUMNS, VIDEO_SCHEMA

VIDEO_VIEW = "video"


def check_video_columns(schema: T.StructType) -> None:
    """Fail unless every column the export uses is present with its stored type."""
    by_name = {f.name: f.dataType for f in schema.fields}
    wanted = {f.name: f.dataType for f in VIDEO_SCHEMA.fields}
    missing = [c for c in USED_COLUMNS if c not in by_name]
    if missing:
        raise ValueError(f"video table lacks columns the export uses: {', '.join(missing)}")
    wrong = [
        f"{c} is {by_name[c].simpleString()}, expected {wanted[c].simpleString()}"
        for c in USED_COLUMNS
        if by_name[c] != wanted[c]
    ]
    if wrong:
        raise ValueError("video table has mistyped columns: " + "; ".join(wrong))


def conform_videos(df: DataFrame) -> DataFrame:
    """Give a video DataFrame the fixed 33-column schema, matching columns by name.

    Absent columns come back as nulls; the used columns must exist with their types.
    """
    check_video_columns(df.schema)
    return df.to(VIDEO_SCHEMA)


def scan_videos(spark: SparkSession, format: str = "parquet", path: str | None = None, **options) -> DataFrame:
    """Full scan of the video table through any Spark source, conformed to the 33-column schema.

    ``format`` and ``options`` go straight to ``spark.read``, so a table in another store is read by
    its connector's format name and options, with the connector on the classpath.
    """
    reader = spark.read.format(format).options(**options)
    df = reader.load(path) if path is not None else reader.load()
    return conform_videos(df)


def scan_video_stream(spark: SparkSession, folder: str, file_glob: str | None = None, format: str = "parquet",
                      **options) -> DataFrame:
    """The video table as a stream of appended files in ``folder`` (optionally filtered by a glob).

    Streaming sources need a schema up front, so the fixed schema is used as the read schema.
    """
    reader = spark.readStream.format(format).schema(VIDEO_SCHEMA).options(**options)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(folder)


def query_videos(videos: DataFrame, sql: str) -> DataFrame:
    """Register the video table as the temporary view ``video`` and run ``sql`` over it."""
    videos.createOrReplaceTempView(VIDEO_VIEW)
    return videos.sparkSession.sql(sql)


def table_files(folder: str, name: str) -> str:
    """A stream's path for the Parquet table ``name``, whether it is one file or a folder of files."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder`` (stored as ``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

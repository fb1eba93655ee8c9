"""Reducing crawled copies to the version a keyed store would hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str = "video_id", version: str = "ts_data_update") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, all columns unchanged.

    Planned as a grouped ``max_by`` with a map-side partial aggregate, so a key holding a large
    share of the rows is reduced in every input task before the shuffle and never gathered whole.
    Rows equal in key and version are copies, so the winner is unique. The key stays the grouping's own
    column, so that a join on it needs no further shuffle.
    """
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_latest"))
    return latest.select(*[key if c == key else F.col(f"_latest.{c}").alias(c) for c in df.columns])


def dedupe_videos(videos: DataFrame) -> DataFrame:
    """The latest crawled version of each video (greatest ``ts_data_update`` per ``video_id``)."""
    return latest_versions(videos, "video_id", "ts_data_update")

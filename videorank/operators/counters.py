"""Math helpers over the engagement counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from videorank.functions.numeric import exact_root, log2_or_special

# Counter columns and the prefixes of their derived columns.
COUNTER_PREFIXES = [("stats_views", "views"), ("stats_likes", "likes"), ("stats_dislikes", "dislikes")]


def counter_math(df: DataFrame, counters: list[tuple[str, str]] | None = None) -> DataFrame:
    """Add ``<prefix>_log2`` and ``<prefix>_root`` for each counter (see :mod:`videorank.functions.numeric`)."""
    added = {}
    for column, prefix in counters or COUNTER_PREFIXES:
        added[f"{prefix}_log2"] = log2_or_special(F.col(column))
        added[f"{prefix}_root"] = exact_root(F.col(column))
    return df.withColumns(added)

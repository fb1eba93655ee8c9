"""Joining rows to a table with one row per key when some keys have a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUSY_SHARE = 0.001  # keys with more than this share of all rows are broadcast; so there are at most a thousand


def look_up(rows: DataFrame, table: DataFrame, key: str, counts: DataFrame | None = None) -> DataFrame:
    """``rows`` with the other columns of ``table``, which has one row per ``key``; null where it has none.

    A shuffle by key would put all rows of a busy key into one task, and a join with an aggregate of
    the same rows can't be split afterwards. So the table's rows for busy keys are broadcast, and only the others
    are shuffled. ``counts`` (the key and a number of rows) saves counting the rows where that is known.
    """
    if counts is None:
        counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.toDF(*["n" if c != key else key for c in counts.columns])
    total = counts.agg(F.sum("n")).first()[0] or 0
    packed = table.select(F.col(key), F.struct(*table.columns).alias("_found"))
    busy = packed.join(F.broadcast(counts.where(F.col("n") > BUSY_SHARE * total).select(key)), key, "left_semi")
    spread = rows.join(F.broadcast(busy.withColumnRenamed("_found", "_busy")), key, "left")
    place = F.when(F.col("_busy").isNotNull() | F.col(key).isNull(), F.xxhash64(*rows.columns)).otherwise(F.xxhash64(key))
    found = spread.withColumn("_place", place).join(packed.withColumn("_place", F.xxhash64(key)), [key, "_place"], "left")
    return found.select(*rows.columns, *[F.coalesce(F.col("_busy")[c], F.col("_found")[c]).alias(c) for c in table.columns if c != key])

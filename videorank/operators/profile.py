"""Table profiles: row, null and key counts, and the formatted size report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def size_line(name_col: Column, count_col: Column) -> Column:
    """'  <name padded to 15> <count with thousands separators, right-aligned in 16>'."""
    return F.format_string("  %-15s %16s", name_col, F.format_number(count_col, 0))


def count_all(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rows)`` for every table, repeats and nulls included."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
         for name, df in tables.items()]
    )


def count_null(tables: dict[str, DataFrame], cols: list[str] | None = None) -> DataFrame:
    """``(table_name, column_name, nulls, rows)`` per column (all, or ``cols`` where present).

    One aggregate pass per table; the wide result is turned into rows with ``stack``.
    """
    frames = []
    for name, df in tables.items():
        columns = [c for c in df.columns if cols is None or c in cols]
        aggs = [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
        wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
        pairs = [part for i, c in enumerate(columns) for part in (F.lit(c), F.col(f"_n{i}"))]
        long = wide.select(
            F.lit(name).alias("table_name"), F.stack(F.lit(len(columns)), *pairs).alias("column_name", "nulls"), "rows"
        )
        frames.append(long.select("table_name", "column_name", F.col("nulls").cast("bigint"), "rows"))
    return _union(frames)


def key_and_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct keys (first column), keys held by several rows and distinct rows per table.

    Rows are first counted by key and row hash, which shuffles two numbers a row. Only rows whose
    hash repeats are then compared whole (nulls equal), so the counts are exact.
    """
    frames = []
    for name, df in tables.items():
        key = df.columns[0]
        row_hash = F.xxhash64(*df.columns)
        hashed = df.select(F.col(key), row_hash.alias("_hash")).groupBy(key, "_hash").agg(F.count(F.lit(1)).alias("_copies"))
        per_key = hashed.groupBy(key).agg(F.sum("_copies").alias("_rows"), F.count_if(F.col("_copies") == 1).alias("_distinct_rows"))
        repeated = hashed.where(F.col("_copies") > 1).select("_hash").distinct()
        whole = df.withColumn("_hash", row_hash).join(repeated, "_hash", "left_semi").groupBy(*df.columns, "_hash").count()
        # A repeated hash may belong to several keys; there, rows that stand alone are counted above.
        shared = whole.join(hashed.where(F.col("_copies") > 1).select(F.col(key).alias("_key"), F.col("_hash").alias("_h")),
                            F.col(key).eqNullSafe(F.col("_key")) & (F.col("_hash") == F.col("_h")), "left_semi")
        compared = shared.groupBy(key).agg(F.lit(0).cast("bigint").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"))
        per_key = per_key.unionByName(compared).groupBy(key).agg(F.sum("_rows").alias("_rows"), F.sum("_distinct_rows").alias("_distinct_rows"))
        frames.append(
            per_key.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.col(key)).alias("distinct_keys"),
                F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).alias("repeated_keys"),
                F.coalesce(F.sum("_distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            ).select(F.lit(name).alias("table_name"), "rows", "distinct_keys", "repeated_keys", "distinct_rows")
        )
    return _union(frames)


def distinct_key_report(
    entries: list[tuple[str, DataFrame, str]],
    approx: bool = False,
    rsd: float = 0.01,
    discount_pct: int = 0,
) -> DataFrame:
    """One row per ``(name, table, key)``: distinct non-null keys and the formatted count line.

    ``approx`` uses HyperLogLog++ (``approx_count_distinct`` with relative deviation ``rsd``) in
    place of the exact count. ``discount_pct`` adds ``discounted = keys - (keys div 100) * pct``
    and formats that figure instead.
    """
    frames = []
    for name, df, key in entries:
        counted = F.approx_count_distinct(key, rsd) if approx else F.count_distinct(F.col(key))
        frames.append(df.agg(counted.cast("bigint").alias("keys")).select(F.lit(name).alias("table_name"), "keys"))
    report = _union(frames)
    if discount_pct:
        report = report.withColumn(
            "discounted",
            (F.col("keys") - F.call_function("div", F.col("keys"), F.lit(100)) * discount_pct).cast("bigint"),
        )
        return report.withColumn("line", size_line(F.col("table_name"), F.col("discounted")))
    return report.withColumn("line", size_line(F.col("table_name"), F.col("keys")))


def table_size_report(
    tables: dict[str, DataFrame],
    keys: dict[str, str],
    approx: bool = False,
    discount_pct: int = 0,
) -> DataFrame:
    """Distinct keys per named table (key column from ``keys``) with the formatted count line."""
    return distinct_key_report([(name, df, keys[name]) for name, df in tables.items()], approx, 0.01, discount_pct)

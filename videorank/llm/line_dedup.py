"""Removal of lines that many sites share.

A line is boilerplate if it stands on at least ``min_sites`` distinct sites. HyperLogLog sketches of
the sites, one per line hash, merge in the aggregation whatever the number of sites; only lines whose
estimate lies within the sketch's error of the threshold get an exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from videorank.llm.frames import without
from videorank.operators.skew import look_up

SKETCH_BITS = 12
SKETCH_ERROR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)  # three standard errors, relative


def drop_shared_lines(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      site_col: str = "source", min_sites: int = 5) -> DataFrame:
    """``documents`` without their boilerplate lines, and ``removed_lines`` (int) with their number.

    Each such line stays once, at its first place in the document with the smallest id (a null id comes first), so
    that copies of a whole document don't all lose their text. Lines are compared without white space at
    their ends; short ones count like long ones, only blank lines always stay. Null texts stay null,
    a null site counts as none. Repeated rows are all treated alike, and a column named
    ``removed_lines`` is replaced.
    """
    documents = without(documents, "removed_lines")
    text_key = F.xxhash64(text_col)
    rows = documents.select(F.col(id_col).alias("id"), text_key.alias("text_key"), F.col(site_col).cast("string").alias("site"),
                            F.posexplode(F.split(text_col, "\n", -1)).alias("at", "line"))
    line = F.trim(F.regexp_replace("line", r"[\t\r]+", " "))
    lines = (rows.where(line != "")
             .select("id", "text_key", "site", "at", F.xxhash64(line).alias("line")))

    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
                                       F.min(F.struct("id", "text_key", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
    spread = spread.where(F.col("sites") >= min_sites * (1 - SKETCH_ERROR)).checkpoint()
    near = spread.where(F.col("sites") <= min_sites * (1 + SKETCH_ERROR)).select("line")
    exact = lines.select("line", "site").distinct().join(near, "line", "left_semi").groupBy("line").agg(F.count("site").alias("exact"))
    shared = spread.join(exact, "line", "left").where(F.coalesce("exact", "sites") >= min_sites).select("line", "first", "n").checkpoint()

    removed = (look_up(lines.drop("site"), shared.drop("n"), "line", counts=shared.select("line", "n"))
               .where(F.col("first").isNotNull() & ~F.struct("id", "text_key", "at").eqNullSafe(F.col("first")))
               .groupBy("id", "text_key").agg(F.collect_set("at").alias("removed")))
    own = documents.withColumn("_text_key", text_key)
    joined = own.join(removed, F.col(id_col).eqNullSafe(F.col("id")) & (F.col("_text_key") == F.col("text_key")), "left")
    parts = F.split(text_col, "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "removed")
    cleaned = F.array_join(F.transform(kept, lambda i: parts[i]), "\n")
    return joined.select(*[F.when(F.col("removed").isNull(), F.col(c)).otherwise(cleaned).alias(c) if c == text_col else F.col(c)
                           for c in documents.columns],
                         F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).alias("removed_lines"))

"""Choosing the export shard of each record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from videorank.operators.records import export_value
from videorank.schema import SHARD_COUNT

# The first 'hashtags=' followed by three words of ASCII letters, digits or underscores,
# separated by single spaces; the first word carries the rank after a five-letter prefix.
ROUTE_PATTERN = r"hashtags=(\w+) \w+ \w+"
RANK_PREFIX_LENGTH = 5


def shard_from_text(text_col: Column, shard_count: int = SHARD_COUNT) -> Column:
    """Read the rank back out of a record's text; 0 when absent, unparsable or out of range."""
    word = F.regexp_extract(text_col, ROUTE_PATTERN, 1)
    number = F.substr(word, F.lit(RANK_PREFIX_LENGTH + 1)).try_cast("int")
    return F.when(number.between(0, shard_count - 1), number).otherwise(F.lit(0)).cast("int")


def route_records(records: DataFrame, shard_count: int = SHARD_COUNT) -> DataFrame:
    """Add ``shard``, read from each rendered record as the index writer expects.

    For ordinary rows this equals ``xrank``; text planted in the id, title or tags earlier in the
    record can choose another shard (see :func:`routing_mismatch_audit`).
    """
    return records.withColumn("shard", shard_from_text(F.col("record"), shard_count))


def uniform_shard(key_cols: list[Column], seed: int = 0, shard_count: int = SHARD_COUNT) -> Column:
    """A repeatable, rank-blind shard: the first 32 bits of md5 over the seed and keys, modulo n."""
    parts: list[Column] = [F.lit(str(seed))]
    for c in key_cols:
        parts += [F.lit(":"), F.coalesce(c.cast("string"), F.lit(""))]
    digest = F.md5(F.concat(*parts))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(shard_count)).cast("int")


def route_uniform(df: DataFrame, shard_count: int = SHARD_COUNT, seed: int = 0) -> DataFrame:
    """Add ``shard`` spread evenly over all shards regardless of rank or content.

    The draw is keyed on the row's identity (video id and crawl time), so identical rows share
    a shard and a rerun with the same seed repeats the assignment.
    """
    key = [F.col("video_id"), F.unix_micros(F.col("ts_data_update"))]
    return df.withColumn("shard", uniform_shard(key, seed, shard_count))


def framed_fields() -> Column:
    """The id, title and tags lines of a record: the only lines that can carry routing text."""
    return F.concat(
        F.lit("video_id="),
        export_value("video_id"),
        F.lit("\nvideo_title="),
        export_value("video_title"),
        F.lit("\nvideo_tags="),
        export_value("video_tags"),
    )


def ranked_shard(shard_count: int = SHARD_COUNT) -> Column:
    """The shard :func:`route_records` reads from a ranked row's record, without scanning the record.

    Routing text can only stand in the id, title or tags lines, which come first; the description
    is cleaned of '=' and the other lines hold numbers and dates. Otherwise the first match is the
    hashtags line itself, whose first word is 'xrank<rank>'. So the shard is the planted one when
    those three lines match, else the rank: the same answer, without running the pattern over
    long descriptions.
    """
    framed = framed_fields()
    return F.when(framed.rlike(ROUTE_PATTERN), shard_from_text(framed, shard_count)).otherwise(
        F.col("xrank")
    ).cast("int")


def routing_mismatch_audit(df: DataFrame, shard_count: int = SHARD_COUNT) -> DataFrame:
    """Rows whose id, title or tags lines carry routing text, with the shard that text picks.

    Only these three fields can plant it: the description is cleaned of '=' and the other lines
    are numbers and dates. The result therefore needs no ranking.
    """
    return (
        df.withColumn("_framed", framed_fields())
        .where(F.col("_framed").rlike(ROUTE_PATTERN))
        .select(
            "video_id",
            "ts_data_update",
            "video_title",
            shard_from_text(F.col("_framed"), shard_count).alias("planted_shard"),
        )
    )

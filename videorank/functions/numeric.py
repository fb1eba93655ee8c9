"""Numeric helpers applied to the engagement counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log2_or_special(c: Column) -> Column:
    """Base-2 logarithm with IEEE results at the edges: -Infinity at 0, NaN below 0, null for null.

    Spark's ``log2`` returns null outside the domain, so the edges are spelled out.
    """
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(c == 0, F.lit(float("-inf")))
        .when(c < 0, F.lit(float("nan")))
        .otherwise(F.log2(c.cast("double")))
    )


def exact_root(c: Column) -> Column:
    """The whole-number square root of a perfect square, else 0 (also 0 for negatives); null for null.

    The root is estimated in floating point and then checked exactly in 64-bit integers, so large
    counters near a perfect square are not misjudged by rounding.
    """
    guess = F.round(F.sqrt(F.greatest(c, F.lit(0)).cast("double"))).cast("bigint")
    return F.when(c.isNull(), F.lit(None).cast("bigint")).when(
        (c >= 0) & (F.try_multiply(guess, guess) == c), guess
    ).otherwise(F.lit(0).cast("bigint"))

"""Data-quality checks on the video table before it is ranked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from videorank.functions.ranking import counter_unusable, title_missing
from videorank.sources.videos import check_video_columns


def validate_videos(df: DataFrame) -> DataFrame:
    """``problems``: every ranking fallback a row would hit, in test order; ``valid``: none.

    Codes are joined and split rather than filtered with a lambda, which keeps the projection
    in generated code.
    """
    check_video_columns(df.schema)
    checks = [
        ("no_title", title_missing(F.col("video_title"))),
        ("bad_date", F.col("ts_video_published").isNull()),
        ("bad_views", counter_unusable(F.col("stats_views"))),
        ("bad_likes", counter_unusable(F.col("stats_likes"))),
        ("bad_dislikes", counter_unusable(F.col("stats_dislikes"))),
    ]
    joined = F.concat_ws(" ", *[F.when(test, F.lit(code)) for code, test in checks])
    problems = F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, " "))
    return df.select("video_id", "ts_data_update", problems.alias("problems")).withColumn(
        "valid", F.size("problems") == 0
    )


def unrankable_rows(scored: DataFrame) -> DataFrame:
    """Rows of a scored frame that take a ranking fallback (``rank_status`` other than 'ok')."""
    return scored.where(F.col("rank_status") != "ok")

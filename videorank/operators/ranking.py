"""Ranking a video DataFrame: score with the first-failure fallback, normalize, pack hashtags."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from videorank.functions.ranking import (
    OLDEST_BAND,
    age_band,
    age_days,
    dislikes_points,
    freshness_score,
    likes_points,
    normalize_rank,
    rank_hashtags,
    rank_status,
    recency_tags,
    views_points,
)

RANK_COLUMNS = ["xrank", "age_tags", "age_days", "absolute_rank", "rank_status", "hashtags"]


def score_with_fallback(df: DataFrame, as_of: date | str | Column | None = None) -> DataFrame:
    """Add ``rank_status``, ``age_days``, ``score``, ``age_tags`` and ``absolute_rank``.

    The tests run in order (title, date, views, likes, dislikes) and the first failure keeps
    the score built so far: 0 for a bad date, freshness for bad views, plus the views term for
    bad likes, plus the likes term for bad dislikes. Any fallback tags the row 'over3years' and
    reports an absolute rank of 0; an untitled row has no score and age 0. Counters are never
    defaulted before ranking, so a null or over-32-bit counter always takes its fallback.
    """
    status = F.col("rank_status")
    age = age_days(F.col("ts_video_published"), as_of)
    fresh = freshness_score(age)
    views = views_points(F.col("stats_views"))
    likes = likes_points(F.col("stats_likes"))
    dislikes = dislikes_points(F.col("stats_dislikes"))
    staged = df.withColumn(
        "rank_status",
        rank_status(
            F.col("video_title"),
            F.col("ts_video_published"),
            F.col("stats_views"),
            F.col("stats_likes"),
            F.col("stats_dislikes"),
        ),
    )
    return staged.withColumns(
        {
            "age_days": F.when(status.isin("no_title", "bad_date"), F.lit(0)).otherwise(age).cast("int"),
            "score": (
                F.when(status == "no_title", F.lit(None))
                .when(status == "bad_date", F.lit(0))
                .when(status == "bad_views", fresh)
                .when(status == "bad_likes", fresh + views)
                .when(status == "bad_dislikes", fresh + views + likes)
                .otherwise(fresh + views + likes - dislikes)
                .cast("bigint")
            ),
            "age_tags": F.when(status == "ok", F.concat_ws(" ", age_band(age), recency_tags(age))).otherwise(
                F.lit(OLDEST_BAND)
            ),
        }
    ).withColumn(
        "absolute_rank", F.when(status == "ok", F.col("score")).otherwise(F.lit(0)).cast("bigint")
    )


def rank_videos(df: DataFrame, as_of: date | str | None = None, seed: int = 0) -> DataFrame:
    """Rank every row from 0 to 200 by age and engagement and tag its age.

    Adds the columns of :func:`score_with_fallback` plus ``xrank`` (the normalized rank) and
    ``hashtags`` ('xrank<r> <tags> days<d> absolute<a>'). ``as_of=None`` ranks as of today.
    Everything is a built-in expression, so the whole step runs in one code-generated stage.
    """
    scored = score_with_fallback(df, as_of)
    ranked = scored.withColumn("xrank", normalize_rank(F.col("score"), F.col("video_id"), seed))
    return ranked.withColumn(
        "hashtags", rank_hashtags(F.col("xrank"), F.col("age_tags"), F.col("age_days"), F.col("absolute_rank"))
    )

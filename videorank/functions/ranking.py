"""Column expressions for the stages of the video rank.

A video's rank comes from its age and its engagement counters:

    age   = days from the UTC date of publication to the as-of date (negative if later)
    score = 200 - age div 3 + views div 1000 + likes div 200 - dislikes div 100

``div`` truncates toward zero. The score is built stage by stage and the first unusable input
stops it (see :func:`rank_status`). Scores outside 10..199 are redrawn into the end bands
0..9 and 191..200 by a deterministic draw keyed on the video id, so a rerun repeats them.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Year-scale age bands: the upper bound in days (inclusive) and the tags for it.
# A video under a year old is tagged 'up1year up3years' (it does not get 'up2years').
AGE_BANDS = [
    (365, "up1year up3years"),
    (730, "up2years up3years"),
    (1095, "up3years"),
]
OLDEST_BAND = "over3years"

# Cumulative recency tags: the upper bound in days (inclusive) and the tags for it.
RECENCY_BANDS = [
    (7, "up1month up2weeks up1week"),
    (14, "up1month up2weeks"),
    (30, "up1month"),
]

# Rank status codes, in the order the tests are applied.
RANK_STATUSES = ["ok", "no_title", "bad_date", "bad_views", "bad_likes", "bad_dislikes"]


def _div(a: Column, b: int) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, F.lit(b))


def as_of_column(as_of: date | str | Column | None) -> Column:
    """The as-of date as a DATE column: a column, a fixed literal, or today's date when ``None``."""
    if isinstance(as_of, Column):
        return as_of
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, datetime):
        as_of = as_of.date()
    if isinstance(as_of, str):
        as_of = date.fromisoformat(as_of)
    return F.lit(as_of)


def utc_day_number(ts_col: Column) -> Column:
    """Days since 1970-01-01 of the timestamp's UTC calendar date, whatever the session time zone."""
    micros = F.unix_micros(ts_col)
    return _div(micros - F.pmod(micros, F.lit(MICROS_PER_DAY)), MICROS_PER_DAY).cast("int")


def age_days(ts_col: Column, as_of: date | str | Column | None = None) -> Column:
    """Calendar days from the UTC publication date to ``as_of``; negative when published later."""
    return (F.unix_date(as_of_column(as_of)) - utc_day_number(ts_col)).cast("int")


def age_band(age_col: Column) -> Column:
    """Year-scale tag list for an age in days; null when the age is null."""
    expr = None
    for bound, tags in AGE_BANDS:
        expr = (F.when(age_col <= bound, tags) if expr is None else expr.when(age_col <= bound, tags))
    return expr.when(age_col.isNotNull(), OLDEST_BAND)


def recency_tags(age_col: Column) -> Column:
    """Cumulative month/two-week/week tags; null (not empty) above 30 days or for a null age."""
    expr = None
    for bound, tags in RECENCY_BANDS:
        expr = (F.when(age_col <= bound, tags) if expr is None else expr.when(age_col <= bound, tags))
    return expr


def freshness_score(age_col: Column) -> Column:
    """200 less one point per three days of age, no bounds."""
    return (F.lit(200) - _div(age_col.cast("bigint"), 3)).cast("bigint")


def views_points(views_col: Column) -> Column:
    return _div(views_col, 1000)


def likes_points(likes_col: Column) -> Column:
    return _div(likes_col, 200)


def dislikes_points(dislikes_col: Column) -> Column:
    return _div(dislikes_col, 100)


def engagement_score(views_col: Column, likes_col: Column, dislikes_col: Column) -> Column:
    """A point per 1000 views and per 200 likes, less a point per 100 dislikes."""
    return (views_points(views_col) + likes_points(likes_col) - dislikes_points(dislikes_col)).cast("bigint")


def title_missing(title_col: Column) -> Column:
    """True for a null or empty title; a title of white space counts as present."""
    return F.coalesce(title_col, F.lit("")) == F.lit("")


def counter_unusable(counter_col: Column) -> Column:
    """True when a counter is null or does not fit a signed 32-bit integer."""
    return counter_col.isNull() | ~counter_col.between(INT32_MIN, INT32_MAX)


def rank_status(
    title_col: Column,
    ts_col: Column,
    views_col: Column,
    likes_col: Column,
    dislikes_col: Column,
) -> Column:
    """The first ranking test that fails, or 'ok'."""
    return (
        F.when(title_missing(title_col), "no_title")
        .when(ts_col.isNull(), "bad_date")
        .when(counter_unusable(views_col), "bad_views")
        .when(counter_unusable(likes_col), "bad_likes")
        .when(counter_unusable(dislikes_col), "bad_dislikes")
        .otherwise("ok")
    )


def rank_draw(key_col: Column, seed: int = 0) -> Column:
    """A repeatable draw from 0..9 for a key: the first 32 bits of md5('<seed>:<key>') modulo 10.

    It stands in for a uniform random draw, survives task retries, and gives identical rows
    identical values. A null key is taken as the empty string.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(key_col, F.lit(""))))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(10)).cast("int")


def normalize_rank(score_col: Column, key_col: Column, seed: int = 0) -> Column:
    """Keep scores 10..199, redraw lower ones into 0..9 and higher ones into 191..200.

    This is not a clamp: a score of exactly 200 is redrawn too. A null score (an untitled video,
    which has none) gives rank 0. The redraw is :func:`rank_draw` of the key.
    """
    draw = rank_draw(key_col, seed)
    return (
        F.when(score_col.isNull(), F.lit(0))
        .when(score_col < 10, draw)
        .when(score_col > 199, F.lit(191) + draw)
        .otherwise(score_col)
        .cast("int")
    )


def rank_hashtags(rank_col: Column, tags_col: Column, age_col: Column, absolute_col: Column) -> Column:
    """Pack rank, age tags, age and raw score as 'xrank<r> <tags> days<d> absolute<a>'."""
    return F.concat(
        F.lit("xrank"),
        rank_col.cast("string"),
        F.lit(" "),
        tags_col,
        F.lit(" days"),
        age_col.cast("string"),
        F.lit(" absolute"),
        absolute_col.cast("string"),
    )

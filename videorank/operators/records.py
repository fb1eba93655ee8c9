"""Rendering ranked videos as the ten-line key=value records the search indexer ingests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from videorank.functions.text import clean_tags, clean_text, join_line_breaks, publish_date

# The record's keys in output order, with the text each takes when its value is null.
# 'null' is the four-letter word; the title's default is the literal 'abc'.
RECORD_DEFAULTS = [
    ("video_id", "null"),
    ("video_title", "abc"),
    ("video_text", "null"),
    ("video_tags", "null"),
    ("stats_likes", "0"),
    ("stats_dislikes", "0"),
    ("stats_views", "0"),
    ("video_seconds", "0"),
    ("ts_video_published", "2000-01-01"),
]

# Fields whose own line breaks pass into the record unless safe framing is asked for.
FRAMED_FIELDS = ("video_id", "video_title", "video_tags")


def export_value(name: str, safe_lines: bool = False) -> Column:
    """The text a record shows for one field: cleaned or formatted, with its null default."""
    c = F.col(name)
    if name == "video_text":
        value = clean_text(c)
    elif name == "video_tags":
        value = clean_tags(c)
    elif name == "ts_video_published":
        value = publish_date(c)
    elif name in ("video_id", "video_title"):
        value = c
    else:
        value = c.cast("string")
    default = dict(RECORD_DEFAULTS)[name]
    out = F.coalesce(value, F.lit(default))
    if safe_lines and name in FRAMED_FIELDS:
        out = join_line_breaks(out)
    return out


def fill_export_defaults(df: DataFrame) -> DataFrame:
    """Add ``out_<field>`` text columns for the nine exported fields, nulls replaced by defaults."""
    return df.withColumns({f"out_{name}": export_value(name) for name, _ in RECORD_DEFAULTS})


def record_column(safe_lines: bool = False, hashtags: str = "hashtags") -> Column:
    """The record: 'key=value' lines joined by LF, the ranked hashtags last, no final line break."""
    parts: list[Column] = []
    for name, _ in RECORD_DEFAULTS:
        parts += [F.lit(f"{name}="), export_value(name, safe_lines), F.lit("\n")]
    parts += [F.lit("hashtags="), F.col(hashtags)]
    return F.concat(*parts)


def render_records(ranked: DataFrame, safe_lines: bool = False) -> DataFrame:
    """Add the ``record`` column to a ranked DataFrame (see :func:`videorank.operators.rank_videos`).

    With ``safe_lines`` every line break inside the id, title and tags becomes a space, so a record
    always has exactly ten non-empty lines and records separated by blank lines split apart again.
    """
    return ranked.withColumn("record", record_column(safe_lines))

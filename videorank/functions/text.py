"""Text expressions for the exported record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from videorank.functions.ranking import utc_day_number

# What the description cleaner turns into one space each: any line break (CR LF counts once),
# three dots in a row, any Unicode "other" (category C) code point such as tabs, controls and
# zero-width spaces, and the markup characters < > ( ) / " = - and backslash.
CLEAN_TEXT_PATTERN = r'\R|\.\.\.|[\p{C}<>()/"=\\-]'

# The characters stripped from a printed tag list.
TAG_BRACKETS = "[]"

# A line break inside a field: CR LF, a lone CR or a lone LF.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"


def clean_text(text_col: Column) -> Column:
    """Replace each line break, control character, ellipsis and markup character with one space.

    Nothing is collapsed or trimmed, so the length never grows and cleaning twice changes nothing.
    """
    return F.regexp_replace(text_col, CLEAN_TEXT_PATTERN, " ")


def clean_tags(tags_col: Column) -> Column:
    """Turn each square bracket of a printed tag list into a space; everything else stays."""
    return F.translate(tags_col, TAG_BRACKETS, " " * len(TAG_BRACKETS))


def join_line_breaks(text_col: Column) -> Column:
    """Turn each line break (CR LF, CR or LF) into one space, so a field stays on one line."""
    return F.regexp_replace(text_col, LINE_BREAK_PATTERN, " ")


def publish_date(ts_col: Column) -> Column:
    """The UTC calendar date of a timestamp as 'yyyy-MM-dd'."""
    return F.date_format(F.date_from_unix_date(utc_day_number(ts_col)), "yyyy-MM-dd")

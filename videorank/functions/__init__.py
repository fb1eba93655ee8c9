"""Per-row column expressions. Every function takes and returns ``Column`` objects built
from ``pyspark.sql.functions`` so that they stay inside whole-stage code generation."""

from videorank.functions.ranking import (
    age_band,
    age_days,
    counter_unusable,
    engagement_score,
    freshness_score,
    normalize_rank,
    rank_draw,
    rank_hashtags,
    rank_status,
    recency_tags,
    title_missing,
    utc_day_number,
)
from videorank.functions.text import clean_tags, clean_text, join_line_breaks, publish_date
from videorank.functions.numeric import exact_root, log2_or_special

__all__ = [
    "age_band",
    "age_days",
    "clean_tags",
    "clean_text",
    "counter_unusable",
    "engagement_score",
    "exact_root",
    "freshness_score",
    "join_line_breaks",
    "log2_or_special",
    "normalize_rank",
    "publish_date",
    "rank_draw",
    "rank_hashtags",
    "rank_status",
    "recency_tags",
    "title_missing",
    "utc_day_number",
]

"""Schemas and fixed sizes shared by every job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import types as T

# The video table as the crawler stores it: 33 nullable columns, in stored order.
VIDEO_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("caption", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("channel_text", T.StringType()),
        T.StructField("channel_title", T.StringType()),
        T.StructField("definition", T.StringType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("projection", T.StringType()),
        T.StructField("safe_alcohol", T.BooleanType()),
        T.StructField("safe_blocked", T.StringType()),
        T.StructField("safe_game_rating", T.StringType()),
        T.StructField("safe_rating", T.StringType()),
        T.StructField("safe_restricted", T.BooleanType()),
        T.StructField("stats_comments", T.LongType()),
        T.StructField("stats_dislikes", T.LongType()),
        T.StructField("stats_favorite", T.LongType()),
        T.StructField("stats_likes", T.LongType()),
        T.StructField("stats_views", T.LongType()),
        T.StructField("topics", T.StringType()),
        T.StructField("topics_relevant", T.StringType()),
        T.StructField("ts_data_update", T.TimestampType()),
        T.StructField("ts_stats_update", T.TimestampType()),
        T.StructField("ts_video_published", T.TimestampType()),
        T.StructField("video_category_id", T.StringType()),
        T.StructField("video_language", T.StringType()),
        T.StructField("video_license", T.BooleanType()),
        T.StructField("video_seconds", T.IntegerType()),
        T.StructField("video_tags", T.StringType()),
        T.StructField("video_text", T.StringType()),
        T.StructField("video_title", T.StringType()),
    ]
)

VIDEO_COLUMNS = [f.name for f in VIDEO_SCHEMA.fields]

# Columns the ranking and the exported record read; a scan must provide them with these types.
USED_COLUMNS = [
    "video_id",
    "video_title",
    "video_text",
    "video_tags",
    "stats_likes",
    "stats_dislikes",
    "stats_views",
    "video_seconds",
    "ts_video_published",
]

# The catalog view: id and title first, then the other descriptive and counter columns.
CATALOG_COLUMNS = [
    "video_id",
    "video_title",
    "channel_id",
    "channel_text",
    "channel_title",
    "duration",
    "stats_comments",
    "stats_dislikes",
    "stats_favorite",
    "stats_likes",
    "stats_views",
    "topics",
    "topics_relevant",
    "ts_video_published",
    "video_category_id",
    "video_language",
    "video_seconds",
    "video_tags",
    "video_text",
]

# Ranks run from 0 to 200 inclusive, one export shard per rank.
SHARD_COUNT = 201

# The counters delivered by the stats feed, in the order the merged table reports them.
STAT_COUNTERS = ["stats_views", "stats_likes", "stats_dislikes", "stats_comments", "stats_favorite"]

# The date the stored catalog was exported on; jobs rank "as of" this day unless told otherwise.
CATALOG_DATE = date(2016, 12, 27)

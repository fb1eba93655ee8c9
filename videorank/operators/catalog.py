"""Catalog views of the video table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from videorank.schema import CATALOG_COLUMNS

# The catalog query as SQL over the view 'video': titled rows in catalog form.
CATALOG_SQL = (
    "SELECT " + ", ".join(CATALOG_COLUMNS) + " FROM video WHERE video_title IS NOT NULL"
)


def filter_titled(df: DataFrame) -> DataFrame:
    """Drop rows with a null title; empty and blank titles stay."""
    return df.where(F.col("video_title").isNotNull())


def project_catalog(df: DataFrame) -> DataFrame:
    """Keep the 19 descriptive and counter columns of the catalog view, id and title first."""
    return df.select(*CATALOG_COLUMNS)


def preview_videos(df: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` titled rows in catalog form, read from as few files as hold them."""
    return filter_titled(df).select(*CATALOG_COLUMNS).limit(n)

"""Small video tables built inside tests, with the full 33-column schema."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from videorank.schema import CATALOG_DATE, VIDEO_SCHEMA

NOON = datetime(CATALOG_DATE.year, CATALOG_DATE.month, CATALOG_DATE.day, 12, tzinfo=timezone.utc)
CRAWLED = datetime(2016, 12, 26, 8, tzinfo=timezone.utc)


def published(age_days: int | None) -> datetime | None:
    return None if age_days is None else NOON - timedelta(days=age_days)


def video_rows(spark, rows: list[dict]):
    """A video DataFrame from dicts of column values; absent columns are null."""
    names = [f.name for f in VIDEO_SCHEMA.fields]
    data = []
    for r in rows:
        r = dict(r)
        r.setdefault("ts_data_update", CRAWLED)
        data.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(data, VIDEO_SCHEMA)

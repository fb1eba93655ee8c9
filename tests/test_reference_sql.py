"""Every job with a reference statement returns the same rows as DuckDB does for that statement."""

import pytest

from frames import diff
from videorank.plans import jobs
from videorank.plans.sql import reference_sql

SQL = reference_sql()
# Jobs that write to a fresh folder are slower; they are checked on one data set only.
WRITERS = {"export_videos", "write_shards", "refresh_shards", "read_shards", "export_videos_append",
           "export_videos_resume", "export_videos_stream", "export_latest_videos", "export_changed_since",
           "quarantine_unrankable", "merge_stat_updates", "merge_stat_updates_stream", "stream_rerank_videos"}


def job(name):
    return getattr(jobs, f"{name}_job")


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sf001(spark, data_root, name):
    folder = str(data_root / "sf0.01")
    assert diff(job(name)(spark, folder), folder, SQL[name]) is None


@pytest.mark.parametrize("name", sorted(set(SQL) - WRITERS))
def test_matches_reference_small(spark, data_root, name):
    folder = str(data_root / "sf0.001")
    assert diff(job(name)(spark, folder), folder, SQL[name]) is None


@pytest.mark.parametrize("name", sorted(set(SQL) - WRITERS))
def test_matches_reference_odd_rows(spark, data_root, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    folder = data_root / "odd"
    if not folder.exists():
        pytest.skip("no odd-rows copy of the tables")
    assert diff(job(name)(spark, str(folder)), str(folder), SQL[name]) is None

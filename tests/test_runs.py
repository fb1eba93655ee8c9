"""Runs over tables stored as folders, runs that stopped, and runs that follow one another."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from builders import published, video_rows
from videorank.operators.stats import unknown_video_snapshots, view_growth
from videorank.plans import export, jobs
from videorank.schema import CATALOG_DATE
from videorank.sources.shards import read_shards, shard_totals, stage_shards
from videorank.streaming import current_merged

T0 = datetime(2016, 12, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def in_parts(spark, data_root, tmp_path_factory):
    """The catalog and the feed, each stored as a folder of three files."""
    folder = tmp_path_factory.mktemp("tables")
    for name in ("videos", "stat_updates"):
        spark.read.parquet(str(data_root / "sf0.001" / f"{name}.parquet")).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("stream, batch", [("merge_stat_updates_stream", "merge_stat_updates"), ("stream_rerank_videos", "rerank_after_stats")])
def test_streams_over_folders_equal_their_batch_jobs(spark, in_parts, stream, batch):
    got = getattr(jobs, f"{stream}_job")(spark, in_parts, files_per_batch=1)
    assert rows(got) == rows(getattr(jobs, f"{batch}_job")(spark, in_parts).select(*got.columns))


def test_export_stream_over_a_folder_writes_every_record(spark, in_parts):
    got = jobs.export_videos_stream_job(spark, in_parts, files_per_batch=1)
    assert rows(got) == rows(jobs.export_videos_job(spark, in_parts))


def test_merged_counters_can_be_read_between_batches(spark, in_parts, workdir):
    work = workdir("between")
    jobs.merge_stat_updates_stream_job(spark, in_parts, work, files_per_batch=1)
    latest = spark.read.parquet(f"{work}/latest-videos")
    merged = current_merged(latest, f"{work}/merged-changes")
    want = jobs.merge_stat_updates_job(spark, in_parts)
    assert spark.read.parquet(f"{work}/merged-changes").select("batch_id").distinct().count() == 3
    assert rows(merged.select(*[c for c in want.columns if c != "updated"])) == rows(want.drop("updated"))


def test_a_stopped_append_leaves_no_trace(spark, workdir):
    path, df = workdir("appends"), video_rows(spark, [dict(video_id=f"v{i}", video_title="t", ts_video_published=published(i)) for i in range(60)])
    export.export_videos(df, path, CATALOG_DATE, 0, layout="partitioned")
    stage_shards(export.videos_to_records(df, CATALOG_DATE, 0), path, "partitioned", "append")  # never published
    added = export.append_export(df, path, CATALOG_DATE, 0)
    totals = shard_totals(spark, path).agg(F.sum("records"), F.sum("bytes")).first()
    held = read_shards(spark, path, "partitioned")
    assert added.agg(F.sum("records_after")).first()[0] == totals[0] == held.count() == 120
    assert totals[1] == held.agg(F.sum(F.octet_length("record") + 2)).first()[0]


def test_resume_redoes_other_exports_and_other_input(spark, in_parts, workdir):
    path, videos = workdir("resume"), jobs.videos(spark, in_parts)
    total = lambda df: df.agg(F.sum("records")).first()[0]
    export.export_latest_videos(videos, path, CATALOG_DATE)
    assert total(export.resume_export(videos, path, CATALOG_DATE)) == videos.count()
    half = workdir("half")
    videos.where("stats_views > 1000").write.parquet(half)
    part = spark.read.schema(videos.schema).parquet(half)
    assert total(export.resume_export(part, path, CATALOG_DATE)) == part.count() < videos.count()


def test_quarantined_rows_are_exported_too(spark, in_parts):
    assert jobs.quarantine_unrankable_job(spark, in_parts).count() > 0
    assert jobs.export_videos_job(spark, in_parts).agg(F.sum("records")).first()[0] == jobs.videos(spark, in_parts).count()


def feed(spark, snapshots):
    return spark.createDataFrame([(i, v, T0 + timedelta(days=d), views, s) for i, v, d, views, s in snapshots],
                                 "update_id long, video_id string, ts_stats_update timestamp, stats_views long, source string")


def test_unknown_video_snapshots_count_deliveries_once(spark):
    updates = feed(spark, [(1, "a", 0, 1, "api"), (2, "x", 0, 1, "api"), (2, "x", 0, 1, "api"), (3, "x", 0, None, "api"),
                           (4, "A", 0, -1, "api"), (5, "x", 1, 1, "api"), (6, "y", 1, 1, "scrape")])
    found = unknown_video_snapshots(updates, video_rows(spark, [dict(video_id="a"), dict(video_id="a")]))
    assert sorted(map(tuple, found.collect())) == [("api", date(2016, 12, 1), 3, 2), ("api", date(2016, 12, 2), 1, 1),
                                                   ("scrape", date(2016, 12, 2), 1, 1)]


def test_view_growth_passes_over_unusable_measurements(spark):
    updates = feed(spark, [(1, "a", -10, 5, ""), (2, "a", -1, 20, ""), (3, "a", 0, 99, ""), (4, "b", -9, 7, ""), (5, "b", -2, None, ""),
                           (6, "b", -1, -1, ""), (7, "c", -3, 4, ""), (8, "c", -3, 6, ""), (9, "d", 2, 1, ""), (10, "a", -15, 2, "")])
    titles = spark.createDataFrame([("a", "A")], "video_id string, video_title string")
    found = {r[0]: tuple(r)[1:] for r in view_growth(updates, titles, "2016-12-01", 7).collect()}
    assert found == {"a": ("A", 20, 15, 3), "b": (None, 7, 0, None), "c": (None, 6, None, None)}

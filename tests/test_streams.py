"""Streaming jobs equal their batch versions, including across several micro-batches and restarts."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from builders import published, video_rows
from videorank.operators import dedupe_videos, merge_stat_updates
from videorank.plans import export
from videorank.schema import CATALOG_DATE, STAT_COUNTERS, VIDEO_SCHEMA
from videorank.sources.shards import read_shards, shard_totals
from videorank.streaming import merged_from_winners, start_export_stream, start_winner_stream

T0 = datetime(2016, 12, 1, tzinfo=timezone.utc)


def test_export_stream_matches_batch(spark, workdir):
    rows = [dict(video_id=f"s{i}", video_title=f"t{i}", ts_video_published=published(i * 9), stats_views=i * 1000,
                 stats_likes=i, stats_dislikes=0) for i in range(60)]
    df = video_rows(spark, rows + rows[:5])
    feed = workdir("feed")
    for k in range(3):
        df.where(F.pmod(F.hash("video_id"), F.lit(3)) == k).coalesce(1).write.parquet(f"{feed}/part{k}")
    stream_dir = workdir("stream")
    src = spark.readStream.schema(VIDEO_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{feed}/part*")
    start_export_stream(src, f"{stream_dir}/shards", f"{stream_dir}/ck", CATALOG_DATE).awaitTermination()
    # A restart from the same checkpoint finds nothing new and must not double anything.
    src2 = spark.readStream.schema(VIDEO_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{feed}/part*")
    start_export_stream(src2, f"{stream_dir}/shards", f"{stream_dir}/ck", CATALOG_DATE).awaitTermination()
    got = sorted(tuple(r) for r in read_shards(spark, f"{stream_dir}/shards", "partitioned").collect())
    want = sorted(tuple(r) for r in export.videos_to_records(df, CATALOG_DATE, 0).select("shard", "record").collect())
    assert got == want
    totals = shard_totals(spark, f"{stream_dir}/shards")
    assert totals.agg(F.sum("records")).first()[0] == 65


def updates_frame(spark):
    # Made-up stats snapshots: late arrivals, a repeated delivery, null counters and an unknown video.
    rows = [
        (1, "a", T0 + timedelta(days=1), T0 + timedelta(days=1), 10, 1, 0, 0, 0, "api"),
        (2, "a", T0 + timedelta(days=3), T0 + timedelta(days=3), 30, None, 0, 0, 0, "api"),
        (2, "a", T0 + timedelta(days=3), T0 + timedelta(days=3), 30, None, 0, 0, 0, "api"),
        (3, "a", T0 + timedelta(days=2), T0 + timedelta(days=9), 20, 2, 0, 0, 0, "backfill"),
        (4, "b", T0 + timedelta(days=1), T0 + timedelta(days=1), -1, 5, 5, 5, 5, "scrape"),
        (5, "b", T0 + timedelta(days=1), T0 + timedelta(days=2), 7, 7, 7, 7, 7, "scrape"),
        (6, "zz", T0, T0, 1, 1, 1, 1, 1, "api"),
        (7, "c", T0 - timedelta(days=30), T0, 99, 99, 99, 99, 99, "api"),
    ]
    schema = ("update_id bigint, video_id string, ts_stats_update timestamp, ts_ingested timestamp, stats_views bigint, "
              "stats_likes bigint, stats_dislikes bigint, stats_comments bigint, stats_favorite bigint, source string")
    return spark.createDataFrame(rows, schema)


def test_batch_merge_rules(spark):
    videos = video_rows(spark, [dict(video_id="a", stats_likes=100, stats_views=1), dict(video_id="b"),
                                dict(video_id="c", ts_stats_update=T0, stats_views=5), dict(video_id="d", stats_views=3)])
    got = {r["video_id"]: r for r in merge_stat_updates(dedupe_videos(videos), updates_frame(spark)).collect()}
    assert set(got) == {"a", "b", "c", "d"}
    assert (got["a"]["stats_views"], got["a"]["stats_likes"], got["a"]["updated"]) == (30, 100, True)
    assert got["a"]["ts_stats_update"] == T0.replace(tzinfo=None) + timedelta(days=3)
    assert (got["b"]["stats_views"], got["b"]["updated"]) == (7, True)
    assert (got["c"]["stats_views"], got["c"]["updated"]) == (5, False)
    assert (got["d"]["stats_views"], got["d"]["updated"]) == (3, False)


def test_stream_merge_matches_batch_in_arrival_order(spark, workdir):
    updates = updates_frame(spark)
    videos = video_rows(spark, [dict(video_id="a", stats_likes=100), dict(video_id="b"),
                                dict(video_id="c", ts_stats_update=T0)])
    feed = workdir("feed")
    arrivals = sorted({r[0] for r in updates.select("ts_ingested").collect()})
    for k, t in enumerate(arrivals):
        updates.where(F.col("ts_ingested") == F.lit(t)).coalesce(1).write.parquet(f"{feed}/batch{k:02d}")
    work = workdir("merge-stream")
    src = spark.readStream.schema(updates.schema).option("maxFilesPerTrigger", 1).parquet(f"{feed}/batch*")
    start_winner_stream(src, f"{work}/winners", f"{work}/ck").awaitTermination()
    streamed = merged_from_winners(dedupe_videos(videos), f"{work}/winners")
    cols = ["video_id", "ts_stats_update", *STAT_COUNTERS, "updated"]
    batch = merge_stat_updates(dedupe_videos(videos), updates)
    assert sorted(map(tuple, streamed.select(cols).collect())) == sorted(map(tuple, batch.select(cols).collect()))


def test_stream_rerank_follows_each_batch(spark, workdir):
    from videorank.operators import rank_videos
    from videorank.operators.ranking import RANK_COLUMNS
    from videorank.streaming import current_ranks, rerank_changed

    updates = updates_frame(spark)
    videos = video_rows(spark, [dict(video_id="a", video_title="t", ts_video_published=published(2), stats_views=0,
                                     stats_likes=0, stats_dislikes=0),
                                dict(video_id="b", video_title="u", ts_video_published=published(40), stats_views=0,
                                     stats_likes=0, stats_dislikes=0),
                                dict(video_id="q", video_title="quiet", ts_video_published=published(9))])
    latest = dedupe_videos(videos)
    feed = workdir("feed")
    arrivals = sorted({r[0] for r in updates.select("ts_ingested").collect()})
    for k, t in enumerate(arrivals):
        updates.where(F.col("ts_ingested") == F.lit(t)).coalesce(1).write.parquet(f"{feed}/batch{k:02d}")
    work = workdir("rerank")
    src = spark.readStream.schema(updates.schema).option("maxFilesPerTrigger", 1).parquet(f"{feed}/batch*")
    start_winner_stream(src, f"{work}/winners", f"{work}/ck",
                        on_batch=rerank_changed(latest, f"{work}/ranks", CATALOG_DATE)).awaitTermination()
    assert spark.read.parquet(f"{work}/ranks").select("batch_id").distinct().count() > 1
    streamed = current_ranks(latest, f"{work}/ranks", CATALOG_DATE)
    batch = rank_videos(merge_stat_updates(latest, updates), CATALOG_DATE).select("video_id", *RANK_COLUMNS)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_stream_keeps_merged_table_current(spark, workdir):
    from videorank.streaming import current_merged, merge_changed

    updates = updates_frame(spark)
    videos = video_rows(spark, [dict(video_id="a", stats_likes=100), dict(video_id="b"),
                                dict(video_id="c", ts_stats_update=T0), dict(video_id="q")])
    latest = dedupe_videos(videos)
    feed = workdir("feed")
    arrivals = sorted({r[0] for r in updates.select("ts_ingested").collect()})
    for k, t in enumerate(arrivals):
        updates.where(F.col("ts_ingested") == F.lit(t)).coalesce(1).write.parquet(f"{feed}/batch{k:02d}")
    work = workdir("merged")
    src = spark.readStream.schema(updates.schema).option("maxFilesPerTrigger", 1).parquet(f"{feed}/batch*")
    start_winner_stream(src, f"{work}/winners", f"{work}/ck",
                        on_batch=merge_changed(latest, f"{work}/merged")).awaitTermination()
    cols = ["video_id", "ts_stats_update", *STAT_COUNTERS, "updated"]
    streamed = current_merged(latest, f"{work}/merged").select(cols)
    batch = merge_stat_updates(latest, updates).select(cols)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_export_stream_restart_after_a_failed_batch(spark, workdir, monkeypatch):
    import pytest as _pytest

    import videorank.streaming.export_stream as export_stream

    rows = [dict(video_id=f"r{i}", video_title=f"t{i}", ts_video_published=published(i * 5), stats_views=i * 700,
                 stats_likes=i, stats_dislikes=0) for i in range(40)]
    df = video_rows(spark, rows)
    feed = workdir("feed")
    for k in range(3):
        df.where(F.pmod(F.hash("video_id"), F.lit(3)) == k).coalesce(1).write.parquet(f"{feed}/part{k}")
    out = workdir("restart")
    real_publish = export_stream.publish_shards
    calls = {"n": 0}

    def publish_failing_once(*args, **kwargs):
        # The second batch stops after its files are written, before it is recorded.
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped for the test")
        return real_publish(*args, **kwargs)

    monkeypatch.setattr(export_stream, "publish_shards", publish_failing_once)

    def run():
        src = spark.readStream.schema(VIDEO_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{feed}/part*")
        start_export_stream(src, f"{out}/shards", f"{out}/ck", CATALOG_DATE).awaitTermination()

    with _pytest.raises(Exception):
        run()
    run()
    got = sorted(tuple(r) for r in read_shards(spark, f"{out}/shards", "partitioned").collect())
    want = sorted(tuple(r) for r in export.videos_to_records(df, CATALOG_DATE, 0).select("shard", "record").collect())
    assert got == want
    assert shard_totals(spark, f"{out}/shards").agg(F.sum("records")).first()[0] == 40


def test_winner_stream_restart_after_a_failed_batch(spark, workdir):
    import pytest as _pytest

    from videorank.streaming import current_merged, merge_changed

    updates = updates_frame(spark)
    videos = video_rows(spark, [dict(video_id="a", stats_likes=100), dict(video_id="b"),
                                dict(video_id="c", ts_stats_update=T0)])
    latest = dedupe_videos(videos)
    feed = workdir("feed")
    arrivals = sorted({r[0] for r in updates.select("ts_ingested").collect()})
    for k, t in enumerate(arrivals):
        updates.where(F.col("ts_ingested") == F.lit(t)).coalesce(1).write.parquet(f"{feed}/batch{k:02d}")
    work = workdir("winners-restart")
    step = merge_changed(latest, f"{work}/merged")
    state = {"failed": False}

    def step_failing_once(batch, batch_id):
        # One batch stops after its winners are stored, before its merged rows are.
        if batch_id == 1 and not state["failed"]:
            state["failed"] = True
            raise RuntimeError("stopped for the test")
        step(batch, batch_id)

    def run():
        src = spark.readStream.schema(updates.schema).option("maxFilesPerTrigger", 1).parquet(f"{feed}/batch*")
        start_winner_stream(src, f"{work}/winners", f"{work}/ck", on_batch=step_failing_once).awaitTermination()

    with _pytest.raises(Exception):
        run()
    run()
    cols = ["video_id", "ts_stats_update", *STAT_COUNTERS, "updated"]
    streamed = current_merged(latest, f"{work}/merged").select(cols)
    batch = merge_stat_updates(latest, updates).select(cols)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))

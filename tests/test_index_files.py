"""Deliveries to the indexer's files, their compaction, and the drift between exports."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from builders import published, video_rows
from videorank.operators.dedupe import dedupe_videos
from videorank.operators.stats import apply_snapshots, winning_snapshots
from videorank.plans.export import export_latest_videos
from videorank.plans.index_files import compact_index, deliver_updates, indexed_records, replace_export
from videorank.schema import CATALOG_DATE
from videorank.sources.shards import record_run, shard_totals

SINCE = datetime(2016, 12, 20, tzinfo=timezone.utc)
DAY = timedelta(days=1)


def video(name, age, crawled=SINCE - DAY, title="t", **more):
    return dict(video_id=name, video_title=title, ts_video_published=published(age), ts_data_update=crawled, stats_views=0, stats_likes=0,
                stats_dislikes=0, **more)


def feed(spark, *rows):
    names = "update_id long, video_id string, ts_stats_update timestamp, ts_ingested timestamp, stats_views long"
    rest = ", stats_likes long, stats_dislikes long, stats_comments long, stats_favorite long"
    return spark.createDataFrame([(*r, None, None, None, None) for r in rows], names + rest)


def held(spark, path):
    return sorted((r["shard"], r["video_id"]) for r in indexed_records(spark, path).collect())


@pytest.fixture()
def delivered(spark, workdir):
    """An export of three videos and a delivery that moves one, repeats one and adds one."""
    path, old = workdir("index"), [video("a", 300), video("b", 300, title="two\n\nparts"), video("c", 330)]
    export_latest_videos(video_rows(spark, old), path, CATALOG_DATE)
    new = video_rows(spark, [*old, video("c", 330, SINCE + DAY, title="new"), video("d", 360, SINCE + DAY)])
    updates = feed(spark, (1, "a", SINCE - 9 * DAY, SINCE + DAY, 5000), (1, "a", SINCE - 9 * DAY, SINCE + DAY, 5000), (2, "b", SINCE, SINCE, 9000))
    return path, new, updates


def test_delivery_appends_what_changed_and_compaction_keeps_the_newest(spark, delivered):
    path, new, updates = delivered
    before = Path(path, "video_100.dat").read_bytes()
    rows = deliver_updates(new, updates, path, SINCE, CATALOG_DATE)
    assert sorted(tuple(r)[:5] for r in rows.collect()) == [("a", False, True, 105, 105), ("c", True, False, 90, 90), ("d", True, False, 80, 80)]
    assert held(spark, path) == [(80, "d"), (90, "c"), (90, "c"), (100, "a"), (100, "b"), (105, "a")]
    assert Path(path, "video_100.dat").read_bytes() == before and len(list(Path(path).glob("video_*.dat"))) == 201
    assert {r["shard"]: r["records_removed"] for r in compact_index(spark, path).collect() if r["records_removed"]} == {90: 1, 100: 1}
    assert held(spark, path) == [(80, "d"), (90, "c"), (100, "b"), (105, "a")]
    assert "video_title=new\n" in Path(path, "video_90.dat").read_text() and "two\n\nparts" in Path(path, "video_100.dat").read_text()
    assert {r["shard"]: (r["records"], r["bytes"]) for r in shard_totals(spark, path).collect() if r["records"]} == {
        n: (1, Path(path, f"video_{n}.dat").stat().st_size) for n in (80, 90, 100, 105)}
    again = compact_index(spark, path).collect()
    assert sum(r["records_removed"] for r in again) == 0 and sum(r["records_after"] for r in again) == 4


def test_compaction_after_two_deliveries_keeps_the_last_record_of_each_video(spark, delivered):
    path, new, updates = delivered
    deliver_updates(new, updates, path, SINCE, CATALOG_DATE)
    later = video_rows(spark, [video("a", 300), video("c", 390, SINCE + 3 * DAY), video("e", 360, SINCE + 3 * DAY)])
    deliver_updates(later, updates.where("false"), path, SINCE + 2 * DAY, CATALOG_DATE)
    assert held(spark, path) == [(70, "c"), (80, "d"), (80, "e"), (90, "c"), (90, "c"), (100, "a"), (100, "b"), (105, "a")]
    assert {r["shard"]: r["records_removed"] for r in compact_index(spark, path).collect() if r["records_removed"]} == {90: 2, 100: 1}
    assert held(spark, path) == [(70, "c"), (80, "d"), (80, "e"), (100, "b"), (105, "a")]


def test_merging_the_feed_shuffles_each_video_once(spark):
    """The wide rows stay where their latest version was found when the snapshots join them."""
    latest = dedupe_videos(video_rows(spark, [video("a", 300), video("b", 330)]))
    merged = apply_snapshots(latest.hint("merge"), winning_snapshots(feed(spark, (1, "a", SINCE, SINCE, 5000)), "ts_ingested"))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_a_delivery_that_stops_is_not_doubled_by_the_next(spark, delivered, monkeypatch):
    path, new, updates = delivered

    def stop(spark, path, run, *rest):
        if not run.endswith("whole"):
            raise KeyboardInterrupt
        record_run(spark, path, run, *rest)

    with monkeypatch.context() as patch:
        patch.setattr("videorank.plans.index_files.record_run", stop)
        with pytest.raises(KeyboardInterrupt):
            deliver_updates(new, updates, path, SINCE, CATALOG_DATE)
    deliver_updates(new, updates, path, SINCE, CATALOG_DATE)
    assert held(spark, path) == [(80, "d"), (90, "c"), (90, "c"), (100, "a"), (100, "b"), (105, "a")]


def test_drift_counts_a_moved_record_twice(spark, workdir):
    path = workdir("drift")
    first = replace_export(video_rows(spark, [video("a", 300), video("b", 300), video("c", 330)]), path, CATALOG_DATE)
    assert {tuple(r) for r in first.collect() if any(tuple(r)[1:])} == {(100, 0, 2, 0, 2), (90, 0, 1, 0, 1)}
    second = replace_export(video_rows(spark, [video("a", 300, title="other"), video("b", 330), video("d", 330)]), path, CATALOG_DATE)
    assert {tuple(r) for r in second.collect() if any(tuple(r)[1:])} == {(100, 2, 0, 1, 1), (90, 1, 2, 1, 2)}

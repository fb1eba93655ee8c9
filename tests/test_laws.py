"""Laws of the jobs whose exact rows are open: sizes, bounds, balance and framing."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from builders import published, video_rows
from videorank.operators import rank_videos, route_uniform
from videorank.plans import jobs
from videorank.schema import CATALOG_DATE, SHARD_COUNT


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def test_preview_size_and_rows(spark, folder):
    table = jobs.videos(spark, folder)
    titled = table.where(F.col("video_title").isNotNull())
    for n in (0, 7, 100, 10**6):
        preview = jobs.preview_videos_job(spark, folder, n)
        rows = preview.collect()
        assert len(rows) == min(n, titled.count())
        available = Counter(tuple(r) for r in jobs.project_catalog_job(spark, folder).where(
            F.col("video_title").isNotNull()).collect())
        shown = Counter(tuple(r) for r in rows)
        assert all(shown[k] <= available[k] for k in shown)


def test_approx_size_report_within_five_percent(spark, folder):
    exact = {r["table_name"]: r["keys"] for r in jobs.table_size_report_job(spark, folder).collect()}
    approx = {r["table_name"]: r["keys"] for r in jobs.table_size_report_approx_job(spark, folder).collect()}
    assert set(exact) == set(approx) == {"visited_domains", "linked_domains", "web_visits", "web_links"}
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n and (approx[name] == 0) == (n == 0)


def test_safe_lines_records_have_ten_non_empty_lines(spark, data_root):
    for sub in ("sf0.01", "odd"):
        if not (data_root / sub).exists():
            continue
        for r in jobs.render_records_safe_lines_job(spark, str(data_root / sub)).select("record").collect():
            lines = r[0].split("\n")
            assert len(lines) == 10 and all(lines)


def test_safe_lines_equal_plain_records_without_line_breaks(spark, folder):
    plain = jobs.render_records_job(spark, folder).withColumnRenamed("record", "plain")
    safe = jobs.render_records_safe_lines_job(spark, folder).withColumnRenamed("record", "safe")
    both = plain.join(safe, ["video_id", "ts_data_update", "xrank"])
    table = jobs.videos(spark, folder).select("video_id", "ts_data_update", "video_title", "video_tags")
    clean = both.join(table.dropDuplicates(["video_id", "ts_data_update"]), ["video_id", "ts_data_update"]).where(
        ~F.coalesce(F.col("video_title"), F.lit("")).rlike("[\r\n]") & ~F.coalesce(F.col("video_tags"), F.lit("")).rlike("[\r\n]")
        & ~F.col("video_id").rlike("[\r\n]"))
    assert clean.where(F.col("plain") != F.col("safe")).count() == 0


def test_uniform_routing_balance(spark):
    rows = spark.range(220000).select(
        F.concat(F.lit("u"), F.col("id").cast("string")).alias("video_id"),
        F.timestamp_micros(F.lit(1482000000000000) + F.col("id")).alias("ts_data_update"),
    )
    counts = [r["count"] for r in route_uniform(rows).groupBy("shard").count().collect()]
    assert len(counts) == SHARD_COUNT
    expected = 220000 / SHARD_COUNT
    assert all(abs(c - expected) <= 0.2 * expected for c in counts)
    again = route_uniform(rows.limit(1000)).collect() == route_uniform(rows.limit(1000)).collect()
    assert again


def test_redraw_bands_are_used_evenly(spark):
    # Made-up videos that all score above 199 (new, many views) or below 10 (old, none).
    rows = [dict(video_id=f"h{i}", video_title="t", ts_video_published=published(0), stats_views=10**6,
                 stats_likes=0, stats_dislikes=0) for i in range(3000)]
    rows += [dict(video_id=f"l{i}", video_title="t", ts_video_published=published(2000), stats_views=0,
                  stats_likes=0, stats_dislikes=0) for i in range(3000)]
    got = rank_videos(video_rows(spark, rows), CATALOG_DATE, 0).groupBy("xrank").count().collect()
    by_rank = {r["xrank"]: r["count"] for r in got}
    assert set(by_rank) == set(range(10)) | set(range(191, 201))
    assert all(200 <= c <= 400 for c in by_rank.values())


def test_export_totals(spark, folder):
    total = jobs.videos(spark, folder).count()
    rows = jobs.export_videos_job(spark, folder).collect()
    assert len(rows) == SHARD_COUNT and sum(r["records"] for r in rows) == total
    latest = jobs.export_latest_videos_job(spark, folder).collect()
    assert sum(r["records"] for r in latest) == jobs.videos(spark, folder).select("video_id").distinct().count()
    load = jobs.shard_load_report_job(spark, folder).collect()
    assert sum(r["share"] for r in load) == pytest.approx(1.0)
    assert {r["shard"]: r["records"] for r in load} == {r["shard"]: r["records"] for r in rows}

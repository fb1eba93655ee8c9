"""Table profiles and rank reports on small tables built here."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from builders import published, video_rows
from videorank.operators import (
    channel_rank_summary,
    count_null,
    dedupe_videos,
    distinct_key_report,
    key_and_row_counts,
    rank_status_report,
    score_with_fallback,
    top_ranked_videos,
)
from videorank.schema import CATALOG_DATE


def test_key_and_row_counts_with_copies_and_null_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (None, "x"), (3, "c")],
                               "k int, v string")
    r = key_and_row_counts({"t": df}).first()
    assert (r["rows"], r["distinct_keys"], r["repeated_keys"], r["distinct_rows"]) == (7, 3, 2, 5)


def test_count_null_counts_only_nulls(spark):
    df = spark.createDataFrame([("", float("nan")), (None, None), ("null", 1.0)], "s string, d double")
    got = {r["column_name"]: (r["nulls"], r["rows"]) for r in count_null({"t": df}).collect()}
    assert got == {"s": (1, 3), "d": (1, 3)}


def test_size_line_format(spark):
    df = spark.range(1234567).withColumnRenamed("id", "k")
    r = distinct_key_report([("web_visits", df, "k"), ("a_very_long_table_name", df.limit(0), "k")]).collect()
    assert r[0]["line"] == "  web_visits             1,234,567"
    assert r[1]["line"] == "  a_very_long_table_name                0"
    d = distinct_key_report([("t", spark.range(1234).withColumnRenamed("id", "k"), "k")], discount_pct=3).first()
    assert d["discounted"] == 1198 and d["line"].endswith("1,198")


def test_approx_keys_within_bound(spark):
    df = spark.range(200000).select((F.col("id") % 150000).alias("k"))
    got = distinct_key_report([("t", df, "k"), ("e", df.limit(0), "k")], approx=True).collect()
    assert abs(got[0]["keys"] - 150000) <= 0.05 * 150000
    assert got[1]["keys"] == 0


def test_status_report_lists_every_status(spark):
    df = video_rows(spark, [dict(video_id="a", video_title="t", ts_video_published=published(3), stats_views=1,
                                 stats_likes=1, stats_dislikes=1), dict(video_id="b"), dict(video_id="b")])
    got = {r["rank_status"]: (r["rows"], r["videos"]) for r in rank_status_report(score_with_fallback(df, CATALOG_DATE)).collect()}
    assert got == {"ok": (1, 1), "no_title": (2, 1), "bad_date": (0, 0), "bad_views": (0, 0), "bad_likes": (0, 0),
                   "bad_dislikes": (0, 0)}


def test_top_ranked_ties_and_latest_version(spark):
    old = datetime(2016, 12, 1, tzinfo=timezone.utc)
    new = datetime(2016, 12, 2, tzinfo=timezone.utc)
    base = dict(video_title="t", ts_video_published=published(0), stats_likes=0, stats_dislikes=0)
    df = video_rows(spark, [dict(base, video_id="b", stats_views=5000), dict(base, video_id="a", stats_views=5000),
                            dict(base, video_id="c", stats_views=1_000_000, ts_data_update=old),
                            dict(base, video_id="c", stats_views=0, ts_data_update=new)])
    top = top_ranked_videos(score_with_fallback(dedupe_videos(df), CATALOG_DATE), 2).collect()
    assert [(r["position"], r["video_id"], r["absolute_rank"]) for r in top] == [(1, "a", 205), (2, "b", 205)]


def test_channel_summary_uses_channel_list_title(spark):
    df = video_rows(spark, [dict(video_id="a", channel_id="C1", channel_title="stale", video_title="t",
                                 ts_video_published=published(0), stats_views=0, stats_likes=0, stats_dislikes=0),
                            dict(video_id="b", channel_id=None), dict(video_id="c", channel_id="C9")])
    channels = spark.createDataFrame([("C1", "Fresh")], "channel_id string, channel_title string")
    got = {r["channel_id"]: r for r in channel_rank_summary(score_with_fallback(df, CATALOG_DATE), channels).collect()}
    assert got["C1"]["channel_title"] == "Fresh" and got["C1"]["max_absolute_rank"] == 200
    assert got[None]["videos"] == 1 and got[None]["mean_absolute_rank"] is None
    assert got["C9"]["channel_title"] is None

"""Reading the video table by its schema, and the quality jobs built on it."""

import pytest
from pyspark.sql import functions as F

from builders import published, video_rows
from videorank.operators import score_with_fallback, validate_videos
from videorank.plans import export
from videorank.schema import CATALOG_DATE, VIDEO_COLUMNS
from videorank.sources import scan_videos


def test_scan_fills_absent_columns_and_keeps_values(spark, workdir):
    path = workdir("partial")
    df = video_rows(spark, [dict(video_id=" A ", video_title="T", ts_video_published=published(1))])
    df.drop("caption", "etag").write.parquet(path)
    got = scan_videos(spark, "parquet", path=path)
    assert got.columns == VIDEO_COLUMNS
    row = got.first()
    assert row["caption"] is None and row["video_id"] == " A " and row["video_title"] == "T"


@pytest.mark.parametrize("change", ["drop", "retype"])
def test_scan_fails_when_a_used_column_is_absent_or_mistyped(spark, workdir, change):
    path = workdir("bad")
    df = video_rows(spark, [dict(video_id="a", stats_views=1)])
    if change == "drop":
        df = df.drop("stats_views")
    else:
        df = df.withColumn("stats_views", F.col("stats_views").cast("string"))
    df.write.parquet(path)
    with pytest.raises(ValueError):
        scan_videos(spark, "parquet", path=path)
    with pytest.raises(ValueError):
        validate_videos(spark.read.parquet(path))


def test_validate_lists_every_problem_in_order(spark):
    df = video_rows(spark, [dict(video_id="a"), dict(video_id="b", video_title="t", ts_video_published=published(1),
                                                      stats_views=1, stats_likes=2, stats_dislikes=3),
                            dict(video_id="c", video_title=" ", ts_video_published=published(1),
                                 stats_views=2**31, stats_likes=None, stats_dislikes=-2**31)])
    got = {r["video_id"]: (r["problems"], r["valid"]) for r in validate_videos(df).collect()}
    assert got["a"] == (["no_title", "bad_date", "bad_views", "bad_likes", "bad_dislikes"], False)
    assert got["b"] == ([], True)
    assert got["c"] == (["bad_views", "bad_likes"], False)


def test_quarantine_keeps_all_columns_and_only_fallback_rows(spark, workdir):
    df = video_rows(spark, [dict(video_id="ok", video_title="t", ts_video_published=published(1), stats_views=1,
                                 stats_likes=1, stats_dislikes=1), dict(video_id="bad", video_title="t"),
                            dict(video_id="bad", video_title="t")])
    path = workdir("quarantine")
    held = export.quarantine_unrankable(score_with_fallback(df, CATALOG_DATE), path)
    assert held.columns == [*VIDEO_COLUMNS, "rank_status"]
    assert [(r["video_id"], r["rank_status"]) for r in held.collect()] == [("bad", "bad_date")] * 2

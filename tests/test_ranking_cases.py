"""Worked ranking cases at each age band edge and for every fallback (as of 2016-12-27, seed 0)."""

import pytest
from pyspark.sql import functions as F

from builders import published, video_rows
from videorank.operators import rank_videos
from videorank.schema import CATALOG_DATE

# id, title, age in days, views, likes, dislikes, allowed xrank (lo, hi), hashtags after "xrank<r> "
CASES = [
    ("g01", "t", 0, 0, 0, 0, (191, 200), "up1year up3years up1month up2weeks up1week days0 absolute200"),
    ("g02", "t", 3, 0, 0, 0, (199, 199), "up1year up3years up1month up2weeks up1week days3 absolute199"),
    ("g03", "t", 7, 0, 0, 0, (198, 198), "up1year up3years up1month up2weeks up1week days7 absolute198"),
    ("g04", "t", 8, 0, 0, 0, (198, 198), "up1year up3years up1month up2weeks days8 absolute198"),
    ("g05", "t", 14, 0, 0, 0, (196, 196), "up1year up3years up1month up2weeks days14 absolute196"),
    ("g06", "t", 15, 0, 0, 0, (195, 195), "up1year up3years up1month days15 absolute195"),
    ("g07", "t", 30, 0, 0, 0, (190, 190), "up1year up3years up1month days30 absolute190"),
    ("g08", "t", 31, 0, 0, 0, (190, 190), "up1year up3years days31 absolute190"),
    ("g09", "t", 365, 50000, 1000, 300, (131, 131), "up1year up3years days365 absolute131"),
    ("g10", "t", 366, 50000, 1000, 300, (130, 130), "up2years up3years days366 absolute130"),
    ("g11", "t", 570, 999, 199, 99, (10, 10), "up2years up3years days570 absolute10"),
    ("g12", "t", 573, 0, 0, 0, (0, 9), "up2years up3years days573 absolute9"),
    ("g13", "t", 730, 100000, 0, 0, (57, 57), "up2years up3years days730 absolute57"),
    ("g14", "t", 731, 100000, 0, 0, (57, 57), "up3years days731 absolute57"),
    ("g15", "t", 1095, 200000, 0, 0, (35, 35), "up3years days1095 absolute35"),
    ("g16", "t", 1096, 200000, 0, 0, (35, 35), "over3years days1096 absolute35"),
    ("g17", "t", 1500, 0, 0, 0, (0, 9), "over3years days1500 absolute-300"),
    ("g18", "t", -5, 0, 0, 1000, (191, 191), "up1year up3years up1month up2weeks up1week days-5 absolute191"),
    ("g19", None, 10, 5000, 0, 0, (0, 0), "over3years days0 absolute0"),
    ("g20", "", 10, 5000, 0, 0, (0, 0), "over3years days0 absolute0"),
    ("g21", "t", None, 5000, 0, 0, (0, 9), "over3years days0 absolute0"),
    ("g22", "t", 300, None, 1000, 300, (100, 100), "over3years days300 absolute0"),
    ("g23", "t", 300, 50000, None, 300, (150, 150), "over3years days300 absolute0"),
    ("g24", "t", 300, 50000, 1000, None, (155, 155), "over3years days300 absolute0"),
    ("g25", "t", 300, 2147483648, 1000, 300, (100, 100), "over3years days300 absolute0"),
    ("g26", "t", 300, 2147483647, 0, 0, (191, 200), "up1year up3years days300 absolute2147583"),
    ("g27", " ", 300, 0, 0, 0, (100, 100), "up1year up3years days300 absolute100"),
]

STATUS = {"g19": "no_title", "g20": "no_title", "g21": "bad_date", "g22": "bad_views", "g23": "bad_likes",
          "g24": "bad_dislikes", "g25": "bad_views"}


@pytest.fixture(scope="module")
def ranked(spark):
    rows = [
        dict(video_id=i, video_title=t, ts_video_published=published(a), stats_views=v, stats_likes=lk,
             stats_dislikes=d)
        for i, t, a, v, lk, d, _, _ in CASES
    ]
    out = rank_videos(video_rows(spark, rows), CATALOG_DATE, 0).select("video_id", "xrank", "rank_status", "hashtags")
    return {r["video_id"]: r for r in out.collect()}


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_case(ranked, case):
    vid, _, _, _, _, _, (lo, hi), rest = case
    row = ranked[vid]
    assert lo <= row["xrank"] <= hi
    assert row["hashtags"] == f"xrank{row['xrank']} {rest}"
    assert row["rank_status"] == STATUS.get(vid, "ok")


def test_time_of_day_and_zone_do_not_matter(spark):
    from datetime import datetime, timezone

    from videorank.functions import age_days

    rows = [dict(video_id="a", ts_video_published=datetime(2016, 12, 27, 0, 0, tzinfo=timezone.utc)),
            dict(video_id="b", ts_video_published=datetime(2016, 12, 27, 23, 59, 59, tzinfo=timezone.utc)),
            dict(video_id="c", ts_video_published=datetime(2016, 12, 26, 23, 59, 59, tzinfo=timezone.utc))]
    df = video_rows(spark, rows)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = {r[0]: r[1] for r in df.select("video_id", age_days(F.col("ts_video_published"), CATALOG_DATE)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {"a": 0, "b": 0, "c": 1}


def test_draw_repeats_and_spreads(spark):
    from videorank.functions.ranking import rank_draw

    df = spark.range(20000).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("k"))
    counts = {r[0]: r[1] for r in df.groupBy(rank_draw(F.col("k"), 0).alias("j")).count().collect()}
    assert set(counts) == set(range(10))
    assert max(counts.values()) < 1.1 * 2000 and min(counts.values()) > 0.9 * 2000
    again = df.select(rank_draw(F.col("k"), 0)).collect() == df.select(rank_draw(F.col("k"), 0)).collect()
    assert again
    other_seed = df.select(rank_draw(F.col("k"), 1).alias("j")).where(F.col("k") == "id1").first()[0]
    assert 0 <= other_seed <= 9

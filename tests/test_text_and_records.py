"""Text cleaning, record rendering and routing on hand-written values."""

import json

import pytest
from pyspark.sql import functions as F

from builders import video_rows
from videorank.functions import clean_tags, clean_text
from videorank.operators import rank_videos, render_records, routing_mismatch_audit
from videorank.operators.routing import shard_from_text
from videorank.schema import CATALOG_DATE

# Input and cleaned output; invisible characters are written as JSON escapes.
CLEAN_CASES = json.loads(r"""
[["a\r\nb", "a b"], ["a\n\nb", "a  b"], ["a\tb", "a b"], ["a....b", "a .b"], ["a..b", "a..b"],
 ["<b>x</b>", " b x  b "], ["k=\"v\"", "k  v "], ["a-b\\c", "a b c"], ["(x)", " x "], ["[x]", "[x]"],
 ["a\u200bb", "a b"], ["a\u2028b", "a b"], ["a\u00a0b", "a\u00a0b"], ["é😀", "é😀"],
 ["a\u000bb\u000cc\u0085d\u2029e\rf", "a b c d e f"], ["a\u0000b\u007fc", "a b c"], ["\u0001x", " x"],
 ["a\ue000b", "a b"], ["......", "  "]]
""")



def test_clean_text_cases(spark):
    df = spark.createDataFrame([(a,) for a, _ in CLEAN_CASES], "s string")
    got = [r[0] for r in df.select(clean_text(F.col("s"))).collect()]
    assert got == [b for _, b in CLEAN_CASES]


def test_clean_text_null_and_tags(spark):
    df = spark.createDataFrame([(None, "[cats, dogs]"), ("x", None), ("y", "'[a]', \"b\"")], "t string, g string")
    got = df.select(clean_text(F.col("t")), clean_tags(F.col("g"))).collect()
    assert [tuple(r) for r in got] == [(None, " cats, dogs "), ("x", None), ("y", "' a ', \"b\"")]


RECORD_CASES = json.loads(r"""
[{"input": {"video_id": "g09", "video_title": "Cats (live)", "video_text": "Part 1/2...best-of",
            "video_tags": "[cats, dogs]", "age": 365,
            "stats_views": 50000, "stats_likes": 1000, "stats_dislikes": 300, "video_seconds": 212},
  "shard": 131,
  "record": "video_id=g09\nvideo_title=Cats (live)\nvideo_text=Part 1 2 best of\nvideo_tags= cats, dogs \nstats_likes=1000\nstats_dislikes=300\nstats_views=50000\nvideo_seconds=212\nts_video_published=2015-12-28\nhashtags=xrank131 up1year up3years days365 absolute131"},
 {"input": {},
  "shard": 0,
  "record": "video_id=null\nvideo_title=abc\nvideo_text=null\nvideo_tags=null\nstats_likes=0\nstats_dislikes=0\nstats_views=0\nvideo_seconds=0\nts_video_published=2000-01-01\nhashtags=xrank0 over3years days0 absolute0"}]
""")


def test_record_cases(spark):
    from builders import published
    from videorank.plans.export import videos_to_records

    rows = []
    for case in RECORD_CASES:
        r = dict(case["input"])
        if "age" in r:
            r["ts_video_published"] = published(r.pop("age"))
        rows.append(r)
    got = videos_to_records(video_rows(spark, rows), CATALOG_DATE, 0).select("shard", "record").collect()
    assert [(r[0], r[1]) for r in got] == [(c["shard"], c["record"]) for c in RECORD_CASES]


ROUTE_CASES = json.loads(r"""
[["hashtags=xrank131 up1year up3years days365 absolute131", 131],
 ["hashtags=xrank195 over3years days-5 absolute0", 195],
 ["no marker", 0],
 ["hashtags=85 over3years days1124", 0],
 ["video_title=hashtags=xrank150 a b\nhashtags=xrank42 over3years days9 absolute0", 150],
 ["video_title=hashtags=xrank999 a b\nhashtags=xrank42 over3years days9 absolute0", 0],
 ["hashtags=xrank a b", 0], ["hashtags=xrankab1 a b", 0], ["hashtags=xrank007 a b", 7],
 ["hashtags=xrank99999999999 a b", 0], ["hashtags=xrank5  a b", 0]]
""")


def test_route_cases(spark):
    df = spark.createDataFrame([(r,) for r, _ in ROUTE_CASES], "record string")
    assert [r[0] for r in df.select(shard_from_text(F.col("record"))).collect()] == [s for _, s in ROUTE_CASES]


def test_safe_lines_keep_framing(spark):
    # Made-up titles holding line breaks, for the test.
    rows = [dict(video_id="a\r\nb", video_title="one\n\ntwo", video_tags="[x,\ry]", video_text="t\n\nu")]
    ranked = rank_videos(video_rows(spark, rows), CATALOG_DATE, 0)
    plain = render_records(ranked).first()["record"]
    safe = render_records(ranked, safe_lines=True).first()["record"]
    assert "\n\n" in plain
    lines = safe.split("\n")
    assert len(lines) == 10 and all(lines)
    assert lines[0] == "video_id=a b" and lines[1] == "video_title=one  two" and lines[3] == "video_tags= x, y "


def test_planted_routing_text_is_audited(spark):
    # Made-up titles that try to pick their own shard, for the test.
    rows = [
        dict(video_id="p1", video_title="hashtags=xrank150 a b"),
        dict(video_id="p2", video_title="ok", video_tags="[hashtags=xrank999 b c]"),
        dict(video_id="p3", video_title="plain", video_text="hashtags=xrank12 a b"),
        dict(video_id="hashtags=xrank5 a b", video_title="x"),
    ]
    got = {r["video_id"]: r["planted_shard"] for r in routing_mismatch_audit(video_rows(spark, rows)).collect()}
    assert got == {"p1": 150, "p2": 0, "hashtags=xrank5 a b": 5}


@pytest.mark.parametrize("value,log2,root", [(0, float("-inf"), 0), (1, 0.0, 1), (16, 4.0, 4), (15, None, 0),
                                              (-4, "nan", 0), (None, "null", None),
                                              (3037000499 ** 2, None, 3037000499)])
def test_counter_math(spark, value, log2, root):
    import math

    from videorank.operators.counters import counter_math

    df = video_rows(spark, [dict(video_id="c", stats_views=value)])
    r = counter_math(df).select("views_log2", "views_root").first()
    if log2 == "null":
        assert r[0] is None
    elif log2 == "nan":
        assert math.isnan(r[0])
    elif log2 is not None:
        assert r[0] == log2
    assert r[1] == root

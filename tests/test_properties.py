"""Laws that hold for any input: cleaning is idempotent, ranks stay in range, partitioning does not matter."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import published, video_rows
from videorank.functions import clean_text
from videorank.operators import rank_videos
from videorank.schema import CATALOG_DATE

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

text = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=40)


@SETTINGS
@given(st.lists(text, min_size=1, max_size=30))
def test_clean_text_idempotent_and_never_longer(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    once = df.select(clean_text(F.col("s")).alias("c"))
    rows = once.select("c", clean_text(F.col("c")).alias("cc")).collect()
    for v, r in zip(values, rows):
        assert r["c"] == r["cc"]
        assert len(r["c"]) <= len(v)


counter = st.one_of(st.none(), st.integers(-10, 10), st.integers(0, 3_000_000_000))
video = st.fixed_dictionaries(
    {
        "video_id": st.text(min_size=1, max_size=6),
        "video_title": st.one_of(st.none(), st.sampled_from(["", " ", "t", "hashtags=xrank150 a b"])),
        "age": st.one_of(st.none(), st.integers(-30, 2000)),
        "stats_views": counter,
        "stats_likes": counter,
        "stats_dislikes": counter,
    }
)


@SETTINGS
@given(st.lists(video, min_size=1, max_size=25))
def test_rank_laws(spark, vids):
    rows = [dict(v, ts_video_published=published(v.pop("age"))) for v in [dict(x) for x in vids]]
    df = video_rows(spark, rows)
    ranked = rank_videos(df, CATALOG_DATE, 0)
    got = ranked.select("xrank", "rank_status", "absolute_rank", "hashtags", "age_tags", "age_days").collect()
    for r in got:
        assert 0 <= r["xrank"] <= 200
        if r["rank_status"] == "ok" and 10 <= r["absolute_rank"] <= 199:
            assert r["xrank"] == r["absolute_rank"]
        if r["rank_status"] == "no_title":
            assert r["xrank"] == 0 and r["hashtags"] == "xrank0 over3years days0 absolute0"
        assert r["hashtags"] == f"xrank{r['xrank']} {r['age_tags']} days{r['age_days']} absolute{r['absolute_rank']}"
    spread = rank_videos(df.repartition(7), CATALOG_DATE, 0).select("video_id", "hashtags")
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, ranked.select("video_id", "hashtags").collect()))


title_or_plant = st.one_of(
    st.none(), st.text(max_size=12),
    st.sampled_from(["hashtags=xrank150 a b", "x hashtags=xrank7 a b", "hashtags=xrank999 a b", "hashtags=xr a b",
                     "hashtags=xrank12 a\nb c", "a\n\nb"]),
)


@SETTINGS
@given(st.lists(st.tuples(st.text(min_size=1, max_size=8), title_or_plant, title_or_plant, st.text(max_size=20)),
                min_size=1, max_size=25))
def test_export_shard_equals_shard_read_from_record(spark, rows):
    from videorank.operators.routing import route_records
    from videorank.plans.export import videos_to_records

    vids = [dict(video_id=i, video_title=t, video_tags=g, video_text=x, ts_video_published=published(3),
                 stats_views=1, stats_likes=1, stats_dislikes=1) for i, t, g, x in rows]
    routed = videos_to_records(video_rows(spark, vids), CATALOG_DATE, 0)
    reread = route_records(routed.withColumnRenamed("shard", "fast")).select("fast", "shard").collect()
    assert all(r["fast"] == r["shard"] for r in reread)

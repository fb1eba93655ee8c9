"""Catalog views, counts and reports against rows written out by hand."""

from datetime import timedelta

from builders import CRAWLED, NOON, published, video_rows
from videorank.operators import age_band_counts, category_rank_summary, channel_freshness_report, count_all, latest_stat_snapshots, project_catalog, score_with_fallback
from videorank.schema import CATALOG_DATE
from videorank.sources import query_videos

FULL = dict(
    video_id="v1", video_title="Tea", channel_id="c1", channel_text="about", channel_title="Pots", duration="PT4M", stats_comments=1, stats_dislikes=2,
    stats_favorite=3, stats_likes=4, stats_views=5, topics="/m/1, /m/2", topics_relevant="/m/3", ts_video_published=published(9), video_category_id="22",
    video_language="en", video_seconds=240, video_tags="[tea, pot]", video_text="how to", caption="true", etag="e", kind="k", definition="hd")
IN_ORDER = ("v1", "Tea", "c1", "about", "Pots", "PT4M", 1, 2, 3, 4, 5, "/m/1, /m/2", "/m/3", published(9), "22", "en", 240, "[tea, pot]", "how to")
NAMES = ["video_id", "video_title", "channel_id", "channel_text", "channel_title", "duration", "stats_comments", "stats_dislikes", "stats_favorite",
         "stats_likes", "stats_views", "topics", "topics_relevant", "ts_video_published", "video_category_id", "video_language", "video_seconds",
         "video_tags", "video_text"]


def plain(df):
    """Rows as tuples, times in UTC."""
    zone = CRAWLED.tzinfo
    return [tuple(v.astimezone(zone) if hasattr(v, "astimezone") else v for v in r) for r in df.collect()]


def test_catalog_form_has_its_columns_in_order(spark):
    view = project_catalog(video_rows(spark, [FULL, FULL, dict(video_id="v2")]))
    assert view.columns == NAMES
    assert sorted(plain(view), key=str) == sorted([IN_ORDER, IN_ORDER, ("v2", *[None] * 18)], key=str)


def test_statements_run_over_the_view(spark):
    videos = video_rows(spark, [FULL, FULL, dict(video_id="v2", video_title=""), dict(video_id="v3", stats_views=7)])
    assert plain(query_videos(videos, "SELECT video_id, stats_views FROM video WHERE video_title IS NULL")) == [("v3", 7)]
    assert plain(query_videos(videos, "SELECT count(*), count(DISTINCT video_id), sum(stats_views) FROM video")) == [(4, 3, 17)]
    other = query_videos(video_rows(spark, [dict(video_id="new")]), "SELECT video_id FROM video")
    assert plain(other) == [("new",)]


def test_all_rows_count(spark):
    tables = {"a": spark.createDataFrame([(1, None), (1, None), (None, None)], "x int, y string"), "b": spark.range(5), "c": spark.range(0)}
    assert sorted(plain(count_all(tables))) == [("a", 3), ("b", 5), ("c", 0)]


def test_latest_snapshot_wins_whatever_the_order_of_arrival(spark):
    early, late = CRAWLED, CRAWLED + timedelta(hours=1)
    rows = [(1, "a", late, NOON, 10, 1, None, 3, 4), (9, "a", early, NOON, 99, 9, 9, 9, 9), (2, "a", late, early, 20, None, 0, -1, 4),
            (2, "a", late, early, 20, None, 0, -1, 4), (3, "b", early, NOON, None, None, None, None, None)]
    names = "update_id long, video_id string, ts_stats_update timestamp, ts_ingested timestamp, stats_views long, stats_likes long, stats_dislikes long, stats_comments long, stats_favorite long"
    found = latest_stat_snapshots(spark.createDataFrame(rows, names))
    assert found.columns == ["video_id", "update_id", "ts_stats_update", "stats_views", "stats_likes", "stats_dislikes", "stats_comments", "stats_favorite", "snapshots"]
    assert sorted(plain(found)) == [("a", 2, late, 20, None, 0, -1, 4, 3), ("b", 3, early, None, None, None, None, None, 1)]


def ranked_rows(spark):
    """Ages at both sides of the bands' edges, and videos that fall back."""
    def video(name, age, views=0, **more):
        return dict(video_id=name, video_title="t", ts_video_published=published(age), stats_views=views, stats_likes=0, stats_dislikes=0, **more)

    return video_rows(spark, [
        video("a", -2, channel_id="c", video_category_id="1"), video("b", 365, 3000, channel_id="c", video_category_id="1"),
        video("c", 366, channel_id="c", video_category_id="x"), video("d", 1095, channel_id="c"), video("e", 1096, channel_id="c"),
        video("f", None, channel_id="c", video_category_id="1"), video("g", 8, None), video("h", 8)])


def test_age_bands_count_fallbacks_as_old(spark):
    found = age_band_counts(score_with_fallback(ranked_rows(spark), CATALOG_DATE))
    assert sorted(plain(found)) == [("over3years", 3, 1), ("up1year up3years", 1, 1), ("up1year up3years up1month up2weeks", 1, 1),
                                    ("up1year up3years up1month up2weeks up1week", 1, 1), ("up2years up3years", 1, 1), ("up3years", 1, 1)]


def test_categories_average_what_ranked(spark):
    categories = spark.createDataFrame([("1", "Film"), ("2", "Cars")], "category_id string, category_title string")
    found = category_rank_summary(score_with_fallback(ranked_rows(spark), CATALOG_DATE), categories)
    # Ranks: a 200, b 200 - 121 + 3, c 200 - 122; without a category d 200 - 365, e 200 - 365, h 200 - 2.
    assert sorted(plain(found), key=str) == sorted([("1", "Film", 3, 2, 141.0), ("x", None, 1, 1, 78.0), (None, None, 4, 3, (-165 - 165 + 198) / 3)], key=str)


def test_freshness_of_a_channel(spark):
    found = channel_freshness_report(ranked_rows(spark), CATALOG_DATE)
    assert found.columns == ["channel_id", "videos", "up1year", "up2years", "up3years", "over3years", "no_date", "fresh_share"]
    assert sorted(plain(found), key=str) == sorted([("c", 6, 2, 1, 1, 1, 1, 2 / 6), (None, 2, 2, 0, 0, 0, 0, 1.0)], key=str)

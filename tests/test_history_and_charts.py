"""Version history, ranks in the past, searches, charts, tag pairs, the cube and view quantiles on small made-up tables."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from builders import CRAWLED, published, video_rows
from videorank.operators.crawl import crawl_distance
from videorank.operators.history import catalog_at, counters_at, rank_at_visit, version_history
from videorank.operators.ranking import score_with_fallback
from videorank.operators.reports import catalog_cube, channel_view_quantiles, channel_view_sketches
from videorank.operators.search import search_terms, search_videos, write_search_index
from videorank.operators.skew import look_up
from videorank.operators.tags import tag_pairs
from videorank.schema import CATALOG_DATE
from videorank.streaming.views_stream import rising_videos, start_day_stream

UPDATES = "update_id long, video_id string, ts_stats_update timestamp, ts_ingested timestamp, stats_views long, stats_likes long, stats_dislikes long, stats_comments long, stats_favorite long"
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def utc(moment):
    return moment.astimezone(timezone.utc)


def feed_rows(seed, count=600):
    """Snapshots of a few videos, half of them of one: late, repeated, tied, null and negative ones among them."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        at = CRAWLED + rng.randrange(300) * HOUR / 2
        value = lambda: rng.choice([None, -1, *[rng.randrange(10**4)] * 6])
        rows.append((i, rng.choice("aaab") + rng.choice(["", "", "x"]), at, at + rng.randrange(10) * DAY, value(), value(), value(), None, None))
    return rows + rows[::50]


@pytest.mark.parametrize("known", [True, False])
def test_lookup_of_busy_keys_equals_a_join(spark, known):
    rng = random.Random(1)
    rows = [(rng.choice(["busy"] * 3 + [None] + [f"k{i}" for i in range(2000)][: rng.randrange(1, 2000)]), i % 50) for i in range(9000)]
    table = spark.createDataFrame([("busy", 1, None), *[(f"k{i}", i, "x") for i in range(0, 2000, 2)]], "key string, value int, other string")
    left = spark.createDataFrame(rows, "key string, number int")
    counts = left.groupBy("key").agg(F.count(F.lit(1)).alias("rows")) if known else None
    found = look_up(left, table, "key", counts)
    assert found.columns == ["key", "number", "value", "other"]
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, left.join(table, "key", "left").select(*found.columns).collect()))
    assert look_up(left.where("false"), table, "key").count() == 0


def test_versions_say_what_changed_and_when_they_held(spark):
    def crawl(days, **more):
        return dict(video_id="a", ts_data_update=CRAWLED + days * DAY, **more)

    rows = [crawl(2, video_title="", stats_views=5), crawl(0, video_title=None), crawl(0, video_title=None), crawl(5, video_title="", stats_views=5),
            dict(video_id="b", ts_data_update=CRAWLED)]
    history = version_history(video_rows(spark, rows))
    found = sorted((r["video_id"], r["version"], utc(r["valid_from"]), r["valid_to"] and utc(r["valid_to"]), r["changed"]) for r in history.collect())
    assert found == [("a", 1, CRAWLED, CRAWLED + 2 * DAY, None), ("a", 2, CRAWLED + 2 * DAY, CRAWLED + 5 * DAY, ["stats_views", "video_title"]),
                     ("a", 3, CRAWLED + 5 * DAY, None, []), ("b", 1, CRAWLED, None, None)]
    for moment, versions in ((CRAWLED - DAY, []), (CRAWLED, [("a", 1), ("b", 1)]), (CRAWLED + 2 * DAY, [("a", 2), ("b", 1)]), (CRAWLED + 99 * DAY, [("a", 3), ("b", 1)])):
        assert sorted((r["video_id"], r["version"]) for r in catalog_at(history, moment).collect()) == versions


def test_counters_known_at_a_moment_equal_a_scan_of_the_feed(spark):
    rows, rng = feed_rows(4), random.Random(5)
    moments = [(i, rng.choice(["a", "ax", "b", "none"]), CRAWLED + rng.randrange(-5, 310) * HOUR / 2) for i in range(200)]
    table = spark.createDataFrame(moments, "visit_id long, video_id string, seen timestamp")
    found = {r["visit_id"]: (r["stats_views"], r["stats_likes"], r["stats_dislikes"]) for r in counters_at(table, spark.createDataFrame(rows, UPDATES), "seen").collect()}
    for i, video, at in moments:
        before = sorted((r for r in rows if r[1] == video and r[2] < at), key=lambda r: (r[2], r[0]))
        assert found[i] == tuple(next((r[c] for r in reversed(before) if r[c] is not None and r[c] >= 0), None) for c in (4, 5, 6))


def test_rank_at_visit_uses_the_day_and_counters_of_the_visit(spark):
    at = datetime(2016, 12, 20, 23, 30, tzinfo=timezone.utc)
    updates = spark.createDataFrame([(1, "a", at - HOUR, at + 9 * DAY, 3000, 0, 0, 0, 0), (2, "a", at, at, 9000, 0, 0, 0, 0)], UPDATES)
    visits = [(1, 7, "a", at), (1, 7, "a", at), (2, 7, "a", at + HOUR), (3, 7, "a", at - 2 * HOUR), (4, 7, "gone", at), (5, 7, None, at), (6, 7, "b", at)]
    catalog = video_rows(spark, [dict(video_id="a", video_title="t", ts_video_published=published(37), stats_views=10**6), dict(video_id="b")])
    found = rank_at_visit(spark.createDataFrame(visits, "visit_id long, domain_id long, video_id string, ts_visit timestamp"), catalog, updates)
    # 30 days old at the first visit and 31 at the second.
    assert sorted((r["visit_id"], r["rank_status"], r["absolute_rank"]) for r in found.collect()) == [
        (1, "ok", 200 - 10 + 3), (2, "ok", 200 - 10 + 9), (3, "bad_views", 0), (4, None, None), (6, "no_title", 0)]


def test_searches_stop_at_the_first_tiers_and_miss_nothing(spark, workdir):
    rng = random.Random(9)
    words = ["tea", "pot", "cat", "Été", "x2"]
    rows = [dict(video_id=f"v{i:03}", video_title=" ".join(rng.sample(words, rng.randrange(1, 5))).upper(), video_text=rng.choice(words), ts_video_published=published(rng.randrange(0, 900, 30)),
                 stats_views=0, stats_likes=0, stats_dislikes=0) for i in range(300)]
    scored = score_with_fallback(video_rows(spark, rows), CATALOG_DATE)
    path = workdir("tiers")
    write_search_index(search_terms(scored), path, [190, 100])
    queries = ["tea", "POT, tea pot!", "cat été x2 tea", "tea missing", "...", "tea", "pot cat tea été x2"]
    found = defaultdict(list)
    for r in search_videos(spark, path, queries, 40).orderBy("query", "position").collect():
        found[r["query"]].append((r["position"], r["video_id"], r["absolute_rank"]))
    ranks = {r["video_id"]: r["absolute_rank"] for r in scored.collect()}
    for query in queries:
        terms = {w for w in query.lower().replace(",", " ").replace("!", " ").replace(".", " ").split()}
        hits = [r["video_id"] for r in rows if terms and terms <= {*r["video_title"].lower().split(), r["video_text"].lower()}]
        best = sorted(hits, key=lambda v: (-ranks[v], v))[:40]
        assert found[query] == [(i, v, ranks[v]) for i, v in enumerate(best, 1)]
    plan = spark.read.parquet(path).where("tier = 0 and term in ('tea', 'pot')")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(tier" in plan and "PushedFilters: [In(term" in plan


def chart_by_hand(rows, k):
    usable = {(r[1], r[2], r[0]): r[4] for r in rows if r[4] is not None and r[4] >= 0}
    last = {}
    for video, at, update in sorted(usable):
        last[video, at.date()] = (at, usable[video, at, update])
    rated = defaultdict(list)
    for (video, day), (at, views) in last.items():
        earlier = [d for v, d in last if v == video and d < day]
        if earlier:
            then, before = last[video, max(earlier)]
            hourly = (views - before) * 3_600_000_000 // ((at - then) // timedelta(microseconds=1))
            if hourly >= 1:
                rated[day].append((-hourly, video, views - before))
    return sorted((day, i, v, g, -h) for day, found in rated.items() for i, (h, v, g) in enumerate(sorted(found)[:k], 1))


def test_daily_chart_of_a_stream_that_stops_and_goes_on(spark, workdir):
    rows = sorted(feed_rows(8), key=lambda r: r[3])
    source, store, progress = workdir("feed"), workdir("days"), workdir("progress")
    for part in (rows[:200], rows[150:400], rows[400:]):  # some snapshots are delivered again
        spark.createDataFrame(part, UPDATES).coalesce(1).write.mode("append").parquet(source)
        start_day_stream(spark.readStream.schema(UPDATES).parquet(source), store, progress).awaitTermination()
    assert sorted(map(tuple, rising_videos(spark, store, 2).collect())) == chart_by_hand(rows, 2)


def test_distances_follow_links_forward_only(spark):
    links = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 4), (1, 4), (6, 5), (5, 5), (4, None), (2, 99), (99, 7), (1, 1), *[(i, i + 1) for i in range(10, 25)], (4, 10)]
    domains = spark.createDataFrame([(i, None if i == 3 else f"h{i}") for i in [*range(1, 8), *range(10, 26)]], "domain_id long, host string")
    table = spark.createDataFrame(links, "from_domain_id long, to_domain_id long")
    found = {r["domain_id"]: r["distance"] for r in crawl_distance(domains, table, [1, 98]).collect()}
    assert found == {1: 0, 2: 1, 3: 2, 4: 1, 5: None, 6: None, 7: None, **{i: i - 8 for i in range(10, 26)}}
    assert {r["distance"] for r in crawl_distance(domains, table, []).collect()} == {None}
    assert crawl_distance(domains.where("false"), table, [1]).count() == 0


def test_tag_pairs_equal_all_pairs(spark):
    rng = random.Random(3)
    tags = ["tea", "Pot", "'cat'", "'", "''", " x y ", "'a b'", "q", "é", "É"]
    rows = [(f"v{i}", "[" + ", ".join(rng.sample(tags, rng.randrange(6))) + "]" if i % 9 else None) for i in range(300)]
    clean = {"tea": "tea", "Pot": "pot", "'cat'": "cat", "'": "'", "''": "", " x y ": "x y", "'a b'": "a b", "q": "q", "é": "é", "É": "é"}
    held = [{clean[t if t in clean else f" {t} "] for t in row[1:-1].split(", ") if t} - {""} if row else set() for _, row in rows]
    counts, total = Counter(t for h in held for t in h), sum(map(bool, held))
    pairs = Counter(p for h in held for p in combinations(sorted(h), 2))
    want = {(a, b, n, counts[a], counts[b]) for (a, b), n in pairs.items() if n >= 20 and n * total > counts[a] * counts[b]}
    found = tag_pairs(spark.createDataFrame(rows, "video_id string, video_tags string"), 20).collect()
    assert want and {tuple(r)[:5] for r in found} == want
    assert all(r["lift"] == pytest.approx(r["videos"] * total / (r["videos_a"] * r["videos_b"])) for r in found)


def test_cube_sums_up_and_keeps_missing_values_apart(spark):
    rows = [dict(video_id="a", video_language="EN ", video_category_id="1", ts_video_published=published(1), channel_id="c", stats_views=5),
            dict(video_id="b", video_language="en", video_category_id=None, ts_video_published=published(1), channel_id="c"),
            dict(video_id="d", video_language=None, video_category_id="", ts_video_published=None, channel_id=None, stats_views=2)]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in catalog_cube(video_rows(spark, rows), CATALOG_DATE).collect()}
    assert len(found) == 18 and found[None, None, None] == (3, 1, 7) and found["en", None, None] == (2, 1, 5)
    assert found[None, "", None] == (2, 1, 2) and found["", "", ""] == (1, 0, 2)
    assert catalog_cube(video_rows(spark, []), CATALOG_DATE).count() == 0


def test_view_quantiles_of_any_span_come_from_the_summaries(spark):
    rng = random.Random(6)
    rows = [dict(video_id=f"v{i}", channel_id=rng.choice(["big"] * 8 + [None, f"c{i % 40}"]), stats_views=int(rng.lognormvariate(6, 3)) if i % 30 else None,
                 ts_video_published=published(rng.randrange(20)) if i % 31 else None) for i in range(6000)]
    sketches = channel_view_sketches(video_rows(spark, rows)).cache()
    for days in ((0, 20), (3, 9), (7, 7)):
        first, last = CATALOG_DATE - days[1] * DAY, CATALOG_DATE - days[0] * DAY
        groups = defaultdict(list)
        for r in rows:
            if r["stats_views"] is not None and r["ts_video_published"] and first <= date.fromisoformat(str(r["ts_video_published"])[:10]) <= last:
                groups[r["channel_id"]].append(r["stats_views"])
        found = {r["channel_id"]: r for r in channel_view_quantiles(sketches, first, last).collect()}
        assert {c: r["videos"] for c, r in found.items()} == {c: len(v) for c, v in groups.items()}
        for channel, views in groups.items():
            for name, q in (("median_views", 0.5), ("p90_views", 0.9), ("p99_views", 0.99)):
                v = found[channel][name]
                assert sum(x <= v for x in views) >= (q - 0.01) * len(views) and sum(x < v for x in views) <= (q + 0.01) * len(views)

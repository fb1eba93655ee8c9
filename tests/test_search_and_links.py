"""Related videos, the word index and the link rank on small tables with known answers."""

import numpy as np
from pyspark.sql import functions as F

from builders import published, video_rows
from videorank.operators.crawl import domain_link_rank
from videorank.operators.ranking import score_with_fallback
from videorank.operators.related import related_videos
from videorank.operators.search import find_videos, search_terms, video_terms, write_search_index
from videorank.schema import CATALOG_DATE


def test_related_videos_equal_all_pairs_where_topics_are_crowded(spark):
    """Many videos on few topics, so that lists overflow and larger sets of topics decide."""
    draw = np.random.default_rng(5)
    rows = [(f"v{i:03}", int(draw.integers(0, 6)), sorted(set(draw.choice(list("abcdefg"), draw.integers(0, 6)).tolist()))) for i in range(300)]
    table = spark.createDataFrame([(v, r, ", ".join(reversed(t)) + ", ," if t else None) for v, r, t in rows], "video_id string, absolute_rank long, topics string")
    want = []
    for video, _, topics in rows:
        others = sorted((-len({*topics} & {*t}), -r, v) for v, r, t in rows if v != video and {*topics} & {*t})
        want += [(video, i, v, -n, -r) for i, (n, r, v) in enumerate(others[:3], 1)]
    assert sorted(map(tuple, related_videos(table, 3).collect())) == sorted(want)


def test_related_videos_of_an_empty_table(spark):
    assert related_videos(spark.createDataFrame([], "video_id string, absolute_rank long, topics string")).count() == 0


def test_terms_keep_marks_and_lose_case(spark, workdir):
    videos = video_rows(spark, [
        dict(video_id="a", video_title="Été, ÉTÉ! x2", video_tags="[été]", video_text="ét́ _été_", ts_video_published=published(3),
             stats_views=0, stats_likes=0, stats_dislikes=0),
        dict(video_id="b", video_title=None, video_text="́x2-3"), dict(video_id="c", video_title="...", video_tags="[]")])
    path = workdir("index")
    index = write_search_index(search_terms(score_with_fallback(videos, CATALOG_DATE)), path)
    assert sorted(map(tuple, index.collect())) == [
        ("3", "b", 0, 0, 1, 1, 0), ("ét́", "a", 0, 0, 1, 1, 199), ("x2", "a", 1, 0, 0, 2, 199), ("x2", "b", 0, 0, 1, 2, 0),
        ("été", "a", 2, 1, 1, 1, 199)]
    assert [r["video_id"] for r in find_videos(spark, path, "X2").collect()] == ["a", "b"]


def test_terms_are_counted_video_by_video(spark):
    """No aggregation holds the terms of many videos, however many a task reads."""
    rows = [("a", 7, "tea pot tea", "[Tea, cup]", "pot. Pot pot"), ("b", 5, None, None, "tea"), ("c", 3, "!", "[]", None)]
    terms = video_terms(spark.createDataFrame(rows, "video_id string, absolute_rank long, video_title string, video_tags string, video_text string"))
    assert sorted(map(tuple, terms.collect())) == [
        ("cup", "a", 0, 1, 0, 7), ("pot", "a", 1, 0, 3, 7), ("tea", "a", 2, 1, 0, 7), ("tea", "b", 0, 0, 1, 5)]
    plan = terms._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan


def test_a_larger_index_has_more_files_not_larger_ones(spark, workdir, monkeypatch):
    monkeypatch.setattr("videorank.operators.search.ROWS_PER_FILE", 100)
    terms = spark.range(3000).selectExpr("concat('t', id % 7) as term", "concat('v', id) as video_id", "id as absolute_rank")
    index = write_search_index(terms, workdir("files"))
    sizes = [r["count"] for r in index.groupBy("_metadata.file_name").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 300


def test_link_rank_solves_its_equations(spark):
    draw = np.random.default_rng(1)
    n = 40
    links = [(int(a), int(b)) for a, b in zip(draw.integers(0, 30, 150), draw.integers(0, n, 150) // draw.integers(1, 9, 150))]
    domains = spark.createDataFrame([(i, None if i == 3 else f"h{i % 7}") for i in range(n)], "domain_id long, host string")
    odd = [(1, None), (2, 99), (98, 2), (5, 5)]
    table = spark.createDataFrame([*links, *links[:20], *odd], "from_domain_id long, to_domain_id long")
    pairs = {(a, b) for a, b in links if a != b}
    out = [sum(a == i for a, _ in pairs) for i in range(n)]
    flow = np.full((n, n), 0.0)
    for i in range(n):
        flow[:, i] = [((i, j) in pairs) / out[i] if out[i] else 1 / n for j in range(n)]
    exact = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    rows = sorted(domain_link_rank(domains, table).collect())
    assert np.abs(np.array([r["score"] for r in rows]) / exact - 1).max() < 1e-3
    assert [r["links_out"] for r in rows] == out and [r["links_in"] for r in rows] == [sum(b == i for _, b in pairs) for i in range(n)]
    assert domain_link_rank(domains.where("false"), table).count() == 0

"""Erasing a channel from small made-up tables and their index."""

from pathlib import Path

import pytest

from builders import CRAWLED, published, video_rows
from videorank.plans.erasure import erase_channel, largest_channel
from videorank.plans.export import export_latest_videos
from videorank.plans.index_files import indexed_records
from videorank.schema import CATALOG_DATE


@pytest.fixture()
def stores(spark, workdir):
    """Channel x has videos a (once listed under y too) and b, whose title holds a blank line; y has c."""
    def video(name, channel, title="t"):
        return dict(video_id=name, channel_id=channel, video_title=title, ts_video_published=published(300), ts_data_update=CRAWLED)
    videos = video_rows(spark, [video("a", "x"), video("a", "x"), video("a", "y"), video("b", "x", "two\n\nparts"), video("c", "y"), video("A", None)])
    tables = {"videos": videos, "channels": spark.createDataFrame([("x", 1), ("y", 2), ("X", 3)], "channel_id string, n int"),
              "stat_updates": spark.createDataFrame([(1, "a"), (1, "a"), (2, "c"), (3, "gone")], "update_id long, video_id string"),
              "web_visits": spark.createDataFrame([(1, "b", "u"), (1, "b", "u"), (2, None, "v"), (3, "c", "w")], "visit_id long, video_id string, url string")}
    index = workdir("index")
    export_latest_videos(videos, index, CATALOG_DATE)
    return tables, index


def counts(df):
    return {r["store"]: tuple(r)[1:] for r in df.collect()}


def test_a_channel_leaves_every_store(spark, stores, workdir):
    tables, index = stores
    out = workdir("out")
    assert largest_channel(tables["videos"]) == "x"
    done = counts(erase_channel(tables, index, out, "x"))
    assert done == {"channels": (3, 1, 0, 2), "videos": (6, 4, 0, 2), "stat_updates": (4, 2, 0, 2), "web_visits": (4, 0, 2, 4), "index": (4, 2, 0, 2)}
    left = {name: spark.read.parquet(f"{out}/{name}.parquet") for name in tables}
    assert sorted(map(tuple, left["web_visits"].collect()), key=str) == [(1, None, "u"), (1, None, "u"), (2, None, "v"), (3, "c", "w")]
    assert all(left[name].schema.names == tables[name].columns for name in tables)
    whole = {r["video_id"]: (r["shard"], r["record"]) for r in indexed_records(spark, index).collect()}
    assert {r["video_id"]: (r["shard"], r["record"]) for r in indexed_records(spark, f"{out}/index").collect()} == {v: whole[v] for v in ("A", "c")}
    assert len(list(Path(out, "index").glob("video_*.dat"))) == 201
    again = counts(erase_channel(left, f"{out}/index", workdir("again"), "x"))
    assert all(removed == changed == 0 for _, removed, changed, _ in again.values())


def test_an_erasure_that_stops_is_repeated_to_the_same_end(spark, stores, workdir, monkeypatch):
    tables, index = stores
    out = workdir("out")
    def stop(*args):
        raise OSError("stopped")
    with monkeypatch.context() as m:
        m.setattr("videorank.plans.erasure.write_shards", stop)
        with pytest.raises(OSError):
            erase_channel(tables, index, out, "x")
    assert counts(erase_channel(tables, index, out, "x"))["index"] == (4, 2, 0, 2)


def test_no_channel_to_erase(stores, workdir):
    tables, index = stores
    assert all(removed == changed == 0 for _, removed, changed, _ in counts(erase_channel(tables, index, workdir("out"), None)).values())

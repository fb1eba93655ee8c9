"""Writing and reading the rank shards: round trips, modes, layouts and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from builders import published, video_rows
from videorank.plans import export
from videorank.schema import CATALOG_DATE, SHARD_COUNT
from videorank.sources.shards import is_complete, read_shards, stage_shards, write_shards


def sample(spark, n=300):
    rows = []
    for i in range(n):
        rows.append(
            dict(
                video_id=f"v{i:05d}",
                video_title=None if i % 11 == 0 else f"clip {i}",
                video_text=f"text {i}... <b>",
                video_tags=f"[t{i % 5}]",
                ts_video_published=published(i % 400 - 5),
                stats_views=i * 917 % 60000,
                stats_likes=i * 31 % 900,
                stats_dislikes=i * 7 % 300,
            )
        )
    return video_rows(spark, rows)


def expected(spark, df):
    routed = export.videos_to_records(df, CATALOG_DATE, 0)
    return {(r["shard"], r["record"]) for r in routed.select("shard", "record").collect()}, routed


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_flat_round_trip(spark, workdir):
    df = sample(spark)
    want, routed = expected(spark, df)
    path = workdir("flat")
    counts = export.export_videos(df, path, CATALOG_DATE, 0)
    got = {r["shard"]: r["records"] for r in counts.collect()}
    assert len(got) == SHARD_COUNT and sum(got.values()) == df.count()
    names = sorted(n for n in os.listdir(local(path)) if n.endswith(".dat"))
    assert names == sorted(f"video_{n}.dat" for n in range(SHARD_COUNT))
    back = read_shards(spark, path, "flat")
    assert {(r["shard"], r["record"]) for r in back.collect()} == want
    with open(os.path.join(local(path), "video_0.dat"), "rb") as fh:
        content = fh.read().decode("utf-8")
    assert content == "".join(rec + "\n\n" for shard, rec in sorted(want) if shard == 0)


def test_write_shards_bytes(spark, workdir):
    df = sample(spark, 120)
    _, routed = expected(spark, df)
    out = write_shards(routed.select("shard", "record"), workdir("bytes"), "flat")
    got = {r["shard"]: (r["records"], r["bytes"]) for r in out.collect()}
    want = routed.groupBy("shard").agg(F.count("*").alias("n"), F.sum(F.octet_length("record") + 2).alias("b"))
    for r in want.collect():
        assert got[r["shard"]] == (r["n"], r["b"])
    assert sum(v[0] for v in got.values()) == 120


def test_overwrite_leaves_no_stale_shard_and_append_doubles(spark, workdir):
    df = sample(spark, 200)
    _, routed = expected(spark, df)
    records = routed.select("shard", "record")
    path = workdir("refresh")
    export.refresh_shards(records, path, "overwrite")
    only_zero = records.withColumn("shard", F.lit(0))
    after = {r["shard"]: r["records"] for r in export.refresh_shards(only_zero, path, "overwrite").collect()}
    assert after[0] == 200 and sum(after.values()) == 200
    assert read_shards(spark, path, "partitioned").where("shard <> 0").count() == 0
    path2 = workdir("append")
    export.refresh_shards(records, path2, "append")
    twice = export.refresh_shards(records, path2, "append")
    assert sum(r["records"] for r in twice.collect()) == 400
    assert read_shards(spark, path2, "partitioned").count() == 400
    assert sorted(os.listdir(local(path2))).count("shard=200") == 1


def test_append_export_reports_before_and_after(spark, workdir):
    df = sample(spark, 150)
    path = workdir("append-export")
    export.export_videos(df, path, CATALOG_DATE, 0, layout="partitioned")
    rows = export.append_export(df, path, CATALOG_DATE, 0).collect()
    assert len(rows) == SHARD_COUNT
    assert all(r["records_after"] == r["records_before"] + r["records_added"] for r in rows)
    assert sum(r["records_added"] for r in rows) == 150 and sum(r["records_after"] for r in rows) == 300


def test_changed_since_appends_only_recent_latest_versions(spark, workdir):
    from datetime import datetime, timezone

    old = datetime(2016, 12, 1, tzinfo=timezone.utc)
    new = datetime(2016, 12, 24, tzinfo=timezone.utc)
    rows = [dict(video_id="a", video_title="x", ts_data_update=old), dict(video_id="a", video_title="y", ts_data_update=new),
            dict(video_id="b", video_title="z", ts_data_update=old), dict(video_id="c", video_title="w", ts_data_update=new),
            dict(video_id="c", video_title="w", ts_data_update=new)]
    df = video_rows(spark, rows)
    path = workdir("changed")
    export.export_videos(df, path, CATALOG_DATE, 0, layout="partitioned")
    added = export.export_changed_since(df, path, datetime(2016, 12, 20, tzinfo=timezone.utc), CATALOG_DATE, 0)
    assert sum(r["records"] for r in added.collect()) == 2


def test_flat_layout_refuses_append(spark, workdir):
    with pytest.raises(ValueError):
        stage_shards(spark.createDataFrame([(0, "r")], "shard int, record string"), workdir("x"), "flat", "append")


def test_stopped_export_is_not_complete_and_resume_equals_one_run(spark, workdir):
    df = sample(spark, 180)
    want, routed = expected(spark, df)
    path = workdir("resume")
    stage_shards(routed.select("shard", "record"), path, "flat", "overwrite")
    assert not is_complete(spark, path)
    with pytest.raises(FileNotFoundError):
        read_shards(spark, path, "flat")
    counts = export.resume_export(df, path, CATALOG_DATE, 0)
    assert sum(r["records"] for r in counts.collect()) == 180
    assert {(r["shard"], r["record"]) for r in read_shards(spark, path, "flat").collect()} == want
    again = export.resume_export(df, path, CATALOG_DATE, 0)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, counts.collect()))


def test_blank_line_in_title_splits_on_read(spark, workdir):
    # A made-up title holding a blank line, for the test.
    df = video_rows(spark, [dict(video_id="s1", video_title="a\n\nb", ts_video_published=published(3)),
                            dict(video_id="s2", video_title="plain", ts_video_published=published(3))])
    path = workdir("split")
    export.export_videos(df, path, CATALOG_DATE, 0)
    assert read_shards(spark, path, "flat").count() == 3


def test_shard_counts_are_exact_under_skew(spark):
    from videorank.sources.shards import _observe_counts, _record_counts

    # A third of the rows in one shard, the rest spread over all 201, across many tasks.
    df = spark.range(0, 300000, numPartitions=37).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 201).cast("int").alias("shard")
    )
    observed, observations = _observe_counts(df, 201)
    observed.write.mode("overwrite").format("noop").save()
    got = _record_counts(observations, 201)
    want = {r["shard"]: r["count"] for r in df.groupBy("shard").count().collect()}
    assert {k: v for k, v in got.items() if v} == want


def test_flat_layout_concatenates_a_shard_written_in_parts(spark, workdir):
    from videorank.sources.shards import _finish_flat, read_shards

    df = sample(spark, 240)
    want, routed = expected(spark, df)
    path = workdir("parts")
    # Write with hot shards split over tasks, as on a file system that can concatenate; a small
    # advisory partition size makes adaptive rebalancing split shards even at this size.
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    try:
        stage_shards(routed.select("shard", "record"), path, "flat", "overwrite", split_hot_shards=True)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    root = local(path)
    multi = [d for d in os.listdir(root) if d.startswith("shard=")
             and len([f for f in os.listdir(os.path.join(root, d)) if f.startswith("part-")]) > 1]
    assert multi, "expected a shard written in several parts"

    def local_concat(fs, target, sources):
        # Stands in for the file system's concat: appends the sources to the target in order,
        # dropping the local checksum file that no longer matches.
        name = local(target.toString())
        with open(name, "ab") as out:
            for src in sources:
                with open(local(src.toString()), "rb") as part:
                    out.write(part.read())
                os.remove(local(src.toString()))
        crc = os.path.join(os.path.dirname(name), f".{os.path.basename(name)}.crc")
        if os.path.exists(crc):
            os.remove(crc)

    sizes = _finish_flat(spark, path, SHARD_COUNT, concat=local_concat)
    assert sorted(n for n in os.listdir(root) if n.endswith(".dat")) == sorted(f"video_{n}.dat" for n in range(SHARD_COUNT))
    assert all(os.path.getsize(os.path.join(root, f"video_{n}.dat")) == sizes[n] for n in range(SHARD_COUNT))
    spark.createDataFrame([("{}", 0, 0, 0)], "params string, shard int, records bigint, bytes bigint").write.json(
        f"{path}/_manifest/run_id=test")
    assert {(r["shard"], r["record"]) for r in read_shards(spark, path, "flat").collect()} == want


def test_append_refuses_a_flat_export(spark, workdir):
    df = sample(spark, 20)
    path = workdir("flat-then-append")
    export.export_videos(df, path, CATALOG_DATE, 0)
    with pytest.raises(ValueError):
        export.append_export(df, path, CATALOG_DATE, 0)

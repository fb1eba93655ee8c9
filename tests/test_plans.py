"""Physical plan checks: pruned scans, no Python workers, one exchange in front of the shard writers."""

import pytest
from pyspark.sql import functions as F

from videorank.plans import export, jobs
from videorank.schema import CATALOG_DATE


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.01")


def test_ranking_stays_in_the_jvm_and_prunes_columns(spark, sf):
    plan = plan_text(jobs.rank_videos_job(spark, sf))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for unused in ("channel_text", "topics", "video_text", "safe_blocked"):
        assert unused not in scan


def test_flat_shards_never_share_a_task(spark, sf, workdir):
    from pathlib import Path

    from videorank.sources.shards import stage_shards

    path = workdir("tasks")
    routed = export.videos_to_records(jobs.videos(spark, sf), CATALOG_DATE, 0).select("shard", "record")
    stage_shards(routed, path, "flat", "overwrite")
    tasks = [part.name.split("-")[1] for part in Path(path.removeprefix("file:")).glob("shard=*/part-*")]
    assert len(tasks) == len(set(tasks)) == routed.select("shard").distinct().count()


def test_title_filter_reaches_the_scan(spark, sf):
    plan = plan_text(jobs.filter_titled_job(spark, sf))
    assert "IsNotNull(video_title)" in plan


def test_dedupe_reduces_before_the_shuffle(spark, sf):
    plan = plan_text(jobs.dedupe_videos_job(spark, sf))
    assert "partial_max_by" in plan


def test_preview_reads_without_ordering(spark, sf):
    plan = plan_text(jobs.preview_videos_job(spark, sf))
    assert "Sort" not in plan and "TakeOrdered" not in plan


def test_row_counts_shuffle_hashes_first(spark, sf):
    from videorank.operators.profile import key_and_row_counts

    plan = plan_text(key_and_row_counts({"videos": jobs.videos(spark, sf)}))
    assert "partial_count(1)" in plan and "_hash" in plan


def test_changes_are_filtered_by_the_scan(spark, sf, workdir, monkeypatch):
    from videorank.plans import export

    seen = []
    monkeypatch.setattr(export, "append_export", lambda df, *rest: seen.append(plan_text(df)) or df.select(
        F.lit(0).alias("shard"), F.lit(0).alias("records_added")))
    export.export_changed_since(jobs.videos(spark, sf), workdir("x"), "2016-12-20", "2016-12-27")
    assert "GreaterThan(ts_data_update" in seen[0] and "channel_text" not in seen[0]


def test_latest_export_reads_only_what_records_need(spark, sf, workdir, monkeypatch):
    from videorank.plans import export

    seen = []
    monkeypatch.setattr(export, "export_videos", lambda df, *rest, **named: seen.append(plan_text(df)))
    export.export_latest_videos(jobs.videos(spark, sf), workdir("x"))
    assert "video_text" in seen[0] and "channel_text" not in seen[0] and "topics" not in seen[0]

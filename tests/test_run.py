"""The command-line runner."""

import pytest

from videorank.plans.run import available, main


def test_lists_every_job():
    names = available()
    assert {"export_videos", "rank_videos", "table_size_report", "site_rollup"} <= set(names)


def test_runs_a_job_and_saves_rows(spark, data_root, workdir):
    out = workdir("cli")
    assert main(["rank_status_report", str(data_root / "sf0.001"), "--save", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 6 and sum(r["rows"] for r in rows) == spark.read.parquet(
        str(data_root / "sf0.001" / "videos.parquet")).count()


def test_passes_the_output_folder_to_writing_jobs(spark, data_root, workdir):
    shards = workdir("cli-export")
    main(["export_videos", str(data_root / "sf0.001"), "--out", shards, "--save", workdir("cli-counts")])
    from videorank.sources.shards import is_complete

    assert is_complete(spark, shards)


def test_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])


def test_ranks_as_of_the_given_date(spark, data_root, workdir):
    out = workdir("cli-date")
    main(["age_days", str(data_root / "sf0.001"), "--as-of", "2017-12-27", "--save", out])
    later = {tuple(r) for r in spark.read.parquet(out).select("video_id", "ts_data_update", "age_days").collect()}
    from videorank.plans.jobs import age_days_job

    ages = {(r["video_id"], r["ts_data_update"], r["age_days"] + 365) for r in age_days_job(spark, str(data_root / "sf0.001")).collect()
            if r["age_days"] is not None}
    assert ages and ages <= later


def test_rejects_parameters_that_a_job_lacks(data_root):
    with pytest.raises(SystemExit):
        main(["count_all", str(data_root / "sf0.001"), "--seed", "3"])

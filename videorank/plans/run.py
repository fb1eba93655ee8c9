"""Run one job from the command line.

    spark-submit --py-files videorank.zip videorank/plans/run.py <job> <data_dir> [--out PATH] [--save PATH]
    python -m videorank.plans.run export_videos /data/catalog --out /data/index/shards

``<job>`` is a function name in :mod:`videorank.plans.jobs` without its ``_job`` suffix (for example
``rank_videos``, ``export_videos``, ``table_size_report``). ``--out`` is the output folder of jobs
that write; ``--save`` stores the returned rows as Parquet; otherwise ``--show`` rows are printed.
A job's own parameters have flags of the same name. Jobs that rank do so as of today unless
``--as-of`` says otherwise. ``--source`` reads the video table through another connector.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from datetime import date, datetime, timezone

from videorank.plans import jobs


def available() -> list[str]:
    return sorted(name[: -len("_job")] for name in dir(jobs) if name.endswith("_job"))


def moment(text: str) -> datetime:
    """An ISO date or time; UTC unless it names another zone."""
    at = datetime.fromisoformat(text)
    return at if at.tzinfo else at.replace(tzinfo=timezone.utc)


PARAMETERS = {"as_of": date.fromisoformat, "seed": int, "since": moment, "mode": str, "n": int, "k": int, "sql": str, "days": int,
              "files_per_batch": int, "min_videos": int, "index": str, "channel_id": str, "from_day": date.fromisoformat, "to_day": date.fromisoformat}
LISTS = {"queries": str, "start": int}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="videorank", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=available())
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="output folder for jobs that write")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--save", help="store the returned rows as Parquet here instead of printing")
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    parser.add_argument("--source", help="format name of the connector that holds the video table")
    parser.add_argument("--source-option", action="append", default=[], metavar="KEY=VALUE", help="option for --source")
    for name, kind in PARAMETERS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=kind, help=f"the job's parameter {name}")
    for name, kind in LISTS.items():
        parser.add_argument(f"--{name}", type=kind, nargs="+", help=f"the job's parameter {name}")
    args = parser.parse_args(argv)

    from videorank.session import build_session

    spark = build_session(app_name=f"videorank-{args.job}", master=args.master)
    job = getattr(jobs, f"{args.job}_job")
    taken = inspect.signature(job).parameters
    given = {name: getattr(args, name) for name in ("out", *PARAMETERS, *LISTS) if getattr(args, name) is not None}
    if unknown := sorted(given.keys() - taken.keys()):
        parser.error(f"{args.job} has no parameter {', '.join(unknown)}")
    kwargs = {"as_of": date.today(), **given} if "as_of" in taken else given
    if args.source:
        spark.conf.set("spark.videorank.source", args.source)
        spark.conf.set("spark.videorank.source.options", json.dumps(dict(o.split("=", 1) for o in args.source_option)))
    result = job(spark, args.data_dir, **kwargs)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

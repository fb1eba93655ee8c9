"""videorank: rank a crawled video catalog and export it as search-index shards on Spark.

The library is organised by the kind of work each module does:

* ``videorank.sources``   – readers and writers (the video table, rank shards).
* ``videorank.functions`` – per-row column expressions (ranking stages, text cleaning).
* ``videorank.operators`` – DataFrame-to-DataFrame steps (rank, render, route, dedupe, merge, reports).
* ``videorank.plans``     – end-to-end jobs over a folder of tables (export, refresh, reports).
* ``videorank.streaming`` – the same jobs fed by Structured Streaming.
"""

from videorank.schema import VIDEO_SCHEMA, VIDEO_COLUMNS, USED_COLUMNS, SHARD_COUNT

__all__ = ["VIDEO_SCHEMA", "VIDEO_COLUMNS", "USED_COLUMNS", "SHARD_COUNT"]

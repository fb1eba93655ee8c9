"""Readers and writers: the video table and the other catalog tables, and the rank shards."""

from videorank.sources.videos import load_table, query_videos, scan_videos, scan_video_stream
from videorank.sources.shards import read_shards, shard_totals, write_shards

__all__ = [
    "load_table",
    "query_videos",
    "read_shards",
    "scan_video_stream",
    "scan_videos",
    "shard_totals",
    "write_shards",
]

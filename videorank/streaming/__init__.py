"""Structured Streaming versions of the export and of the stats-feed merge."""

from videorank.streaming.export_stream import start_export_stream
from videorank.streaming.stats_stream import (
    current_merged,
    current_ranks,
    current_rows,
    follow_changes,
    merge_changed,
    merged_from_winners,
    rerank_changed,
    start_winner_stream,
)

__all__ = [
    "current_merged",
    "current_ranks",
    "current_rows",
    "follow_changes",
    "merge_changed",
    "merged_from_winners",
    "rerank_changed",
    "start_export_stream",
    "start_winner_stream",
]

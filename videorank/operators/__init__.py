"""DataFrame-to-DataFrame steps of the export and its reports."""

from videorank.operators.crawl import domain_link_rank, site_of, site_rollup
from videorank.operators.catalog import filter_titled, preview_videos, project_catalog
from videorank.operators.dedupe import dedupe_videos, latest_versions
from videorank.operators.profile import (
    count_all,
    count_null,
    distinct_key_report,
    key_and_row_counts,
    table_size_report,
)
from videorank.operators.quality import unrankable_rows, validate_videos
from videorank.operators.ranking import rank_videos, score_with_fallback
from videorank.operators.records import fill_export_defaults, render_records
from videorank.operators.related import related_videos
from videorank.operators.reports import (
    age_band_counts,
    category_rank_summary,
    channel_freshness_report,
    channel_rank_summary,
    rank_status_report,
    shard_load_report,
    top_ranked_videos,
)
from videorank.operators.routing import route_records, route_uniform, routing_mismatch_audit
from videorank.operators.search import find_videos, search_terms, write_search_index
from videorank.operators.stats import (
    apply_snapshots,
    combine_winners,
    latest_stat_snapshots,
    merge_stat_updates,
    stats_feed_lag_report,
    winning_snapshots,
)

__all__ = [
    "age_band_counts",
    "apply_snapshots",
    "category_rank_summary",
    "channel_freshness_report",
    "channel_rank_summary",
    "combine_winners",
    "count_all",
    "count_null",
    "dedupe_videos",
    "distinct_key_report",
    "domain_link_rank",
    "fill_export_defaults",
    "filter_titled",
    "find_videos",
    "key_and_row_counts",
    "latest_stat_snapshots",
    "latest_versions",
    "merge_stat_updates",
    "preview_videos",
    "project_catalog",
    "rank_status_report",
    "rank_videos",
    "related_videos",
    "render_records",
    "route_records",
    "route_uniform",
    "routing_mismatch_audit",
    "score_with_fallback",
    "search_terms",
    "shard_load_report",
    "site_of",
    "site_rollup",
    "stats_feed_lag_report",
    "table_size_report",
    "top_ranked_videos",
    "unrankable_rows",
    "validate_videos",
    "winning_snapshots",
    "write_search_index",
]

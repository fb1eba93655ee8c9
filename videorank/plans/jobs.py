"""Table-level jobs: each takes a session and the folder holding the tables, and returns a DataFrame.

The folder holds one Parquet table per name (``<folder>/<name>.parquet``): ``videos`` (the crawled
catalog), ``stat_updates`` (the stats feed), ``channels``, ``video_categories`` and the web-crawl
tables ``web_domains``, ``web_visits`` and ``web_links``. Ranking jobs use ``as_of`` (default: the
catalog's export date) and ``seed``. Jobs that write take an output folder; without one they use
a new folder under the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from videorank import functions as vf
from videorank.operators import catalog, counters, dedupe, profile, quality, ranking, records, reports, routing, stats
from videorank.operators.backtest import rank_backtest
from videorank.operators.crawl import crawl_distance, domain_link_rank, site_rollup
from videorank.operators.history import rank_at_visit, version_history
from videorank.operators.related import related_videos
from videorank.operators.reports import all_shards, fill_missing
from videorank.operators.search import search_terms, search_videos, tier_bounds, write_search_index
from videorank.operators.tags import tag_pairs
from videorank.plans import erasure, export, index_files
from videorank.schema import CATALOG_DATE, STAT_COUNTERS, VIDEO_COLUMNS
from videorank.session import new_work_dir, path_exists
from videorank.sources.shards import manifest, read_shards, shard_totals, write_shards
from videorank.sources.videos import load_table, query_videos, scan_video_stream, scan_videos, table_files
from videorank.streaming.export_stream import start_export_stream
from videorank.streaming.stats_stream import current_ranks, merge_changed, merged_from_winners, rerank_changed, start_winner_stream
from videorank.streaming.views_stream import rising_videos, start_day_stream

ROW_ID = ["video_id", "ts_data_update"]

# The tables of the catalog and its crawl, in report order.
CATALOG_TABLES = ["videos", "stat_updates", "channels", "video_categories", "web_domains", "web_visits", "web_links"]

# The increment boundary for the changed-since export.
DEFAULT_SINCE = datetime(2016, 12, 20, tzinfo=timezone.utc)

# Searches for trying out the word index.
SAMPLE_QUERIES = ("soju pori noli", "Taxejuli, HETOLOPE!", "café ma")


def videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The video table, conformed to its 33-column schema.

    With ``spark.videorank.source`` set to a format's name, the table is read through that connector
    instead, with the options in ``spark.videorank.source.options`` (a JSON object).
    """
    source = spark.conf.get("spark.videorank.source", "")
    if source:
        return scan_videos(spark, source, **json.loads(spark.conf.get("spark.videorank.source.options", "{}")))
    return scan_videos(spark, "parquet", path=f"{data_dir.rstrip('/')}/videos.parquet")


# What ranking reads, plus the row identity; deduplicating only these keeps the scan narrow
# (the winning version is the same whichever columns ride along, as copies are identical).
RANK_INPUTS = ["video_id", "ts_data_update", "video_title", "ts_video_published", "stats_views", "stats_likes",
               "stats_dislikes"]


def latest_videos(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    """The latest version of each video, limited to the ranking inputs and ``extra`` columns."""
    keep = RANK_INPUTS + [c for c in extra or [] if c not in RANK_INPUTS]
    return dedupe.dedupe_videos(videos(spark, data_dir).select(*keep))


def _tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: load_table(spark, data_dir, name) for name in names}


# ---- scans and catalog views -------------------------------------------------------------

def scan_videos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored video row with the fixed 33 columns."""
    return videos(spark, data_dir)


def query_videos_job(spark: SparkSession, data_dir: str, sql: str = catalog.CATALOG_SQL) -> DataFrame:
    """A SQL statement over the view ``video`` (by default the titled rows in catalog form)."""
    return query_videos(videos(spark, data_dir), sql)


def filter_titled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.filter_titled(videos(spark, data_dir))


def project_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.project_catalog(videos(spark, data_dir))


def preview_videos_job(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return catalog.preview_videos(videos(spark, data_dir), n)


# ---- ranking stages ----------------------------------------------------------------------

def title_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    v = videos(spark, data_dir)
    return v.select(*ROW_ID, "video_title", vf.title_missing(F.col("video_title")).alias("title_missing"))


def age_days_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE) -> DataFrame:
    v = videos(spark, data_dir)
    return v.select(*ROW_ID, "ts_video_published", vf.age_days(F.col("ts_video_published"), as_of).alias("age_days"))


def _aged(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    v = videos(spark, data_dir)
    return v.select(*ROW_ID, vf.age_days(F.col("ts_video_published"), as_of).alias("age_days"))


def age_band_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE) -> DataFrame:
    return _aged(spark, data_dir, as_of).withColumn("age_band", vf.age_band(F.col("age_days")))


def recency_tags_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE) -> DataFrame:
    return _aged(spark, data_dir, as_of).withColumn("recency_tags", vf.recency_tags(F.col("age_days")))


def freshness_score_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE) -> DataFrame:
    return _aged(spark, data_dir, as_of).withColumn("freshness", vf.freshness_score(F.col("age_days")))


def engagement_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    v = videos(spark, data_dir)
    return v.select(
        *ROW_ID,
        "stats_views",
        "stats_likes",
        "stats_dislikes",
        vf.engagement_score(F.col("stats_views"), F.col("stats_likes"), F.col("stats_dislikes")).alias("engagement"),
    )


def score_with_fallback_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE) -> DataFrame:
    scored = ranking.score_with_fallback(videos(spark, data_dir), as_of)
    return scored.select(*ROW_ID, "rank_status", "age_days", "score", "age_tags", "absolute_rank")


def normalize_rank_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE, seed: int = 0) -> DataFrame:
    ranked = ranking.rank_videos(videos(spark, data_dir), as_of, seed)
    return ranked.select(*ROW_ID, "score", "xrank")


def rank_hashtags_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE, seed: int = 0) -> DataFrame:
    ranked = ranking.rank_videos(videos(spark, data_dir), as_of, seed)
    return ranked.select(*ROW_ID, "xrank", "age_tags", "age_days", "absolute_rank", "hashtags")


def rank_videos_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE, seed: int = 0) -> DataFrame:
    ranked = ranking.rank_videos(videos(spark, data_dir), as_of, seed)
    return ranked.select(*ROW_ID, *ranking.RANK_COLUMNS)


# ---- record text -------------------------------------------------------------------------

def clean_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    v = videos(spark, data_dir)
    return v.select(*ROW_ID, "video_text", vf.clean_text(F.col("video_text")).alias("video_text_clean"))


def clean_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    v = videos(spark, data_dir)
    return v.select(*ROW_ID, "video_tags", vf.clean_tags(F.col("video_tags")).alias("video_tags_clean"))


def publish_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    v = videos(spark, data_dir)
    return v.select(*ROW_ID, "ts_video_published", vf.publish_date(F.col("ts_video_published")).alias("published_date"))


def fill_export_defaults_job(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = records.fill_export_defaults(videos(spark, data_dir))
    return filled.select(*ROW_ID, *[f"out_{name}" for name, _ in records.RECORD_DEFAULTS])


def render_records_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE, seed: int = 0) -> DataFrame:
    rendered = records.render_records(ranking.rank_videos(videos(spark, data_dir), as_of, seed))
    return rendered.select(*ROW_ID, "xrank", "record")


def render_records_safe_lines_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE,
                                  seed: int = 0) -> DataFrame:
    rendered = records.render_records(ranking.rank_videos(videos(spark, data_dir), as_of, seed), safe_lines=True)
    return rendered.select(*ROW_ID, "xrank", "record")


def counter_math_job(spark: SparkSession, data_dir: str) -> DataFrame:
    computed = counters.counter_math(videos(spark, data_dir))
    return computed.select(
        *ROW_ID, "views_log2", "views_root", "likes_log2", "likes_root", "dislikes_log2", "dislikes_root"
    )


# ---- routing -----------------------------------------------------------------------------

def route_records_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE, seed: int = 0) -> DataFrame:
    routed = export.videos_to_records(videos(spark, data_dir), as_of, seed)
    return routed.select(*ROW_ID, "record", "shard")


def route_uniform_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE, seed: int = 0) -> DataFrame:
    return routing.route_uniform(videos(spark, data_dir), seed=seed).select(*ROW_ID, "shard")


def routing_mismatch_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.routing_mismatch_audit(videos(spark, data_dir))


# ---- quality -----------------------------------------------------------------------------

def validate_videos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_videos(videos(spark, data_dir))


def quarantine_unrankable_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE,
                              out: str | None = None) -> DataFrame:
    """Quarantine the rows that fall back in ranking; the export of the same table is not filtered."""
    scored = ranking.score_with_fallback(videos(spark, data_dir), as_of)
    held = export.quarantine_unrankable(scored, out or new_work_dir(spark, "quarantine"))
    return held.select(*ROW_ID, "rank_status")


# ---- keyed store: dedupe and stats feed --------------------------------------------------

def dedupe_videos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.dedupe_videos(videos(spark, data_dir))


def latest_stat_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.latest_stat_snapshots(load_table(spark, data_dir, "stat_updates"))


def _merged(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Latest video rows with the stats feed applied (all columns, or the ranking inputs and ``columns``)."""
    latest = (dedupe.dedupe_videos(videos(spark, data_dir)) if columns is None
              else latest_videos(spark, data_dir, columns))
    return stats.merge_stat_updates(latest, load_table(spark, data_dir, "stat_updates"))


def write_merged_table(merged: DataFrame, path: str) -> DataFrame:
    """Store the merged video table hash-partitioned and sorted by ``video_id``; read it back."""
    (
        merged.repartition("video_id")
        .sortWithinPartitions("video_id")
        .write.mode("overwrite")
        .parquet(path)
    )
    return merged.sparkSession.read.parquet(path)


def merge_stat_updates_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Upsert the stats feed into the latest video rows and store the merged table."""
    stored = write_merged_table(_merged(spark, data_dir), out or new_work_dir(spark, "merged-videos"))
    return stored.select(*stats.MERGED_STAT_COLUMNS)


def rerank_after_stats_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE, seed: int = 0) -> DataFrame:
    ranked = ranking.rank_videos(_merged(spark, data_dir, ["ts_stats_update", *STAT_COUNTERS]), as_of, seed)
    return ranked.select("video_id", *ranking.RANK_COLUMNS)


def _stream_winners(spark: SparkSession, data_dir: str, work: str, on_batch=None, files_per_batch: int | None = None) -> str:
    reader = spark.readStream.schema(load_table(spark, data_dir, "stat_updates").schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    feed = reader.parquet(table_files(data_dir, "stat_updates"))
    winners_path = f"{work}/winners"
    query = start_winner_stream(feed, winners_path, f"{work}/checkpoint", on_batch=on_batch)
    query.awaitTermination()
    return winners_path


def _store_latest(latest: DataFrame, path: str) -> DataFrame:
    """Keep the catalog's latest versions for a stream, so that no micro-batch reduces it again."""
    latest.write.mode("overwrite").parquet(path)
    return latest.sparkSession.read.parquet(path)


def merge_stat_updates_stream_job(spark: SparkSession, data_dir: str, out: str | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Apply the stats feed as a stream.

    Every micro-batch stores the merged counters of the videos it changed;
    ``current_merged(latest-videos, merged-changes)`` reads them while the stream runs. The whole
    merged table is stored once all of the feed has arrived.
    """
    work = out or new_work_dir(spark, "stats-stream")
    columns = ["video_id", "ts_data_update", "ts_stats_update", *STAT_COUNTERS]
    latest = _store_latest(dedupe.dedupe_videos(videos(spark, data_dir).select(*columns)), f"{work}/latest-videos")
    winners = _stream_winners(spark, data_dir, work, merge_changed(latest, f"{work}/merged-changes"), files_per_batch)
    merged = merged_from_winners(dedupe.dedupe_videos(videos(spark, data_dir)), winners)
    return write_merged_table(merged, f"{work}/merged-videos").select(*stats.MERGED_STAT_COLUMNS)


def stream_rerank_videos_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE, seed: int = 0,
                             out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep ranks current as the stats feed streams in: every micro-batch re-ranks the videos whose
    counters it changed. Returns the current ranks once all of the feed has arrived."""
    work = out or new_work_dir(spark, "rerank-stream")
    latest = _store_latest(latest_videos(spark, data_dir, ["ts_stats_update", *STAT_COUNTERS]), f"{work}/latest-videos")
    _stream_winners(spark, data_dir, work, rerank_changed(latest, f"{work}/ranks", as_of, seed), files_per_batch)
    return current_ranks(latest, f"{work}/ranks", as_of, seed)


def unknown_video_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots of videos that the catalog lacks, per source and day, to chase crawl gaps."""
    return stats.unknown_video_snapshots(load_table(spark, data_dir, "stat_updates"), videos(spark, data_dir))


def video_view_growth_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE, days: int = 7) -> DataFrame:
    """Views that each video gained in the last ``days`` and in as many before, to find videos on the rise."""
    titles = dedupe.dedupe_videos(videos(spark, data_dir).select("video_id", "ts_data_update", "video_title"))
    return stats.view_growth(load_table(spark, data_dir, "stat_updates"), titles, as_of, days)


def rank_backtest_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE, days: int = 7) -> DataFrame:
    """How well the rank ``days`` ago agrees with the views gained since, per age band and for all videos."""
    return rank_backtest(latest_videos(spark, data_dir), load_table(spark, data_dir, "stat_updates"), as_of, days)


def rising_videos_stream_job(spark: SparkSession, data_dir: str, k: int = 100, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The videos of each day whose views rise fastest, from the stats feed read as a stream."""
    work = out or new_work_dir(spark, "rising-videos")
    reader = spark.readStream.schema(load_table(spark, data_dir, "stat_updates").schema)
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader
    start_day_stream(reader.parquet(table_files(data_dir, "stat_updates")), f"{work}/days", f"{work}/checkpoint").awaitTermination()
    return rising_videos(spark, f"{work}/days", k)


def video_version_history_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store every version of each video with the time it was valid; returns the versions and what changed in each.

    The stored table has all source columns; ``operators.history.catalog_at`` reads the catalog of any moment from it.
    """
    path = out or new_work_dir(spark, "video-history")
    version_history(videos(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("video_id", "version", "valid_from", "valid_to", "changed")


def rank_at_visit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rank that each embedded video had when the crawler saw the page, to learn which sites pick up videos early."""
    t = _tables(spark, data_dir, ["web_visits", "stat_updates"])
    latest = dedupe.dedupe_videos(videos(spark, data_dir).select("video_id", "ts_data_update", "video_title", "ts_video_published"))
    return rank_at_visit(t["web_visits"], latest, t["stat_updates"])


# ---- table profiles ----------------------------------------------------------------------

def count_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.count_all(_tables(spark, data_dir, CATALOG_TABLES))


def count_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.count_null(_tables(spark, data_dir, CATALOG_TABLES))


def key_and_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.key_and_row_counts(_tables(spark, data_dir, CATALOG_TABLES))


def _crawl_entries(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame, str]]:
    domains = load_table(spark, data_dir, "web_domains")
    return [
        ("visited_domains", domains.where(F.col("kind") == "visited"), "domain_id"),
        ("linked_domains", domains.where(F.col("kind") == "linked"), "domain_id"),
        ("web_visits", load_table(spark, data_dir, "web_visits"), "visit_id"),
        ("web_links", load_table(spark, data_dir, "web_links"), "link_id"),
    ]


def table_size_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_key_report(_crawl_entries(spark, data_dir))


def table_size_report_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_key_report(_crawl_entries(spark, data_dir), approx=True).select("table_name", "keys")


def table_size_report_discounted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_key_report(_crawl_entries(spark, data_dir), discount_pct=3)


def table_size_report_shared_job(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = [
        ("customer", load_table(spark, data_dir, "customer"), "c_custkey"),
        ("orders", load_table(spark, data_dir, "orders"), "o_orderkey"),
        ("lineitem", load_table(spark, data_dir, "lineitem"), "l_orderkey"),
        ("events", load_table(spark, data_dir, "events"), "event_id"),
    ]
    return profile.distinct_key_report(entries)


# ---- rank reports ------------------------------------------------------------------------

def rank_status_report_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE) -> DataFrame:
    return reports.rank_status_report(ranking.score_with_fallback(videos(spark, data_dir), as_of))


def age_band_counts_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE) -> DataFrame:
    return reports.age_band_counts(ranking.score_with_fallback(videos(spark, data_dir), as_of))


def shard_load_report_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE, seed: int = 0) -> DataFrame:
    return reports.shard_load_report(export.videos_to_records(videos(spark, data_dir), as_of, seed))


def top_ranked_videos_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE, k: int = 100) -> DataFrame:
    latest = latest_videos(spark, data_dir)
    return reports.top_ranked_videos(ranking.score_with_fallback(latest, as_of), k)


def channel_rank_summary_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE) -> DataFrame:
    latest = ranking.score_with_fallback(latest_videos(spark, data_dir, ["channel_id"]), as_of)
    return reports.channel_rank_summary(latest, load_table(spark, data_dir, "channels"))


def category_rank_summary_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE) -> DataFrame:
    latest = ranking.score_with_fallback(latest_videos(spark, data_dir, ["video_category_id"]), as_of)
    return reports.category_rank_summary(latest, load_table(spark, data_dir, "video_categories"))


def channel_freshness_report_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE) -> DataFrame:
    """How fresh each channel's catalog is: latest videos per age band."""
    return reports.channel_freshness_report(latest_videos(spark, data_dir, ["channel_id"]), as_of)


def catalog_cube_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE) -> DataFrame:
    """Videos, channels and views by language, category and age band with all subtotals, for a dashboard."""
    columns = ["video_id", "ts_data_update", "video_language", "video_category_id", "ts_video_published", "channel_id", "stats_views"]
    return reports.catalog_cube(dedupe.dedupe_videos(videos(spark, data_dir).select(*columns)), as_of)


def channel_view_quantiles_job(spark: SparkSession, data_dir: str, from_day: date = date(2016, 10, 1), to_day: date = date(2016, 12, 26),
                               out: str | None = None) -> DataFrame:
    """Median and top view counts of each channel's videos published in a span of days.

    Stores a summary per channel and day first, unless ``out`` holds them already, and answers from these.
    """
    path = out or new_work_dir(spark, "view-sketches")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        latest = dedupe.dedupe_videos(videos(spark, data_dir).select("video_id", "ts_data_update", "channel_id", "ts_video_published", "stats_views"))
        reports.channel_view_sketches(latest).write.mode("overwrite").parquet(path)
    return reports.channel_view_quantiles(spark.read.parquet(path), from_day, to_day)


# ---- feed and crawl reports ----------------------------------------------------------------

def stats_feed_lag_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival lag and late share of the stats feed per source."""
    return stats.stats_feed_lag_report(load_table(spark, data_dir, "stat_updates"))


def site_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl facts per site, with the host spellings of one site rolled together."""
    t = _tables(spark, data_dir, ["web_domains", "web_visits", "web_links"])
    return site_rollup(t["web_domains"], t["web_visits"], t["web_links"])


def domain_link_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains scored by the links that lead to them, so that the crawler visits the most referenced first."""
    t = _tables(spark, data_dir, ["web_domains", "web_links"])
    return domain_link_rank(t["web_domains"], t["web_links"])


def crawl_distance_job(spark: SparkSession, data_dir: str, start: Sequence[int] = (1,)) -> DataFrame:
    """How many links lie between the crawl's start and each domain, to find those it reaches late or never."""
    t = _tables(spark, data_dir, ["web_domains", "web_links"])
    return crawl_distance(t["web_domains"], t["web_links"], start)


# ---- search and suggestions ----------------------------------------------------------------

def build_search_index_job(spark: SparkSession, data_dir: str, out: str | None = None, as_of: date = CATALOG_DATE) -> DataFrame:
    """Build and store the word index over the latest version of each video."""
    latest = ranking.score_with_fallback(latest_videos(spark, data_dir, ["video_tags", "video_text"]), as_of)
    bounds = tier_bounds(ranking.score_with_fallback(latest_videos(spark, data_dir), as_of))
    return write_search_index(search_terms(latest), out or new_work_dir(spark, "search-index"), bounds)


def search_videos_job(spark: SparkSession, data_dir: str, queries: Sequence[str] = SAMPLE_QUERIES, k: int = 10, index: str | None = None,
                      as_of: date = CATALOG_DATE) -> DataFrame:
    """The ``k`` best ranked videos that hold all words of each query, with their titles.

    Answers from the word index at ``index``, as :func:`build_search_index_job` stores it; without one it is built first.
    """
    if index is None:
        index = new_work_dir(spark, "search-index")
        build_search_index_job(spark, data_dir, index, as_of)
    found = search_videos(spark, index, queries, k)
    listed = videos(spark, data_dir).select("video_id", "ts_data_update", "video_title").join(F.broadcast(found.select("video_id").distinct()), "video_id", "left_semi")
    return found.join(dedupe.dedupe_videos(listed), "video_id").select("query", "position", "video_id", "video_title", "absolute_rank")


def tag_pairs_job(spark: SparkSession, data_dir: str, min_videos: int = 5) -> DataFrame:
    """Tags that videos bear together more often than by chance, to widen searches and suggest tags."""
    return tag_pairs(dedupe.dedupe_videos(videos(spark, data_dir).select("video_id", "ts_data_update", "video_tags")), min_videos)


def related_videos_job(spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE, k: int = 10) -> DataFrame:
    """The ``k`` videos to suggest next to each video: those that share most topics, best ranked first."""
    return related_videos(ranking.score_with_fallback(latest_videos(spark, data_dir, ["topics"]), as_of), k)


# ---- shard outputs -----------------------------------------------------------------------

def export_videos_job(spark: SparkSession, data_dir: str, out: str | None = None, as_of: date = CATALOG_DATE,
                      seed: int = 0) -> DataFrame:
    """The whole export: every row ranked, rendered and written to ``video_<n>.dat`` shards."""
    return export.export_videos(videos(spark, data_dir), out or new_work_dir(spark, "export"), as_of, seed)


def write_shards_job(spark: SparkSession, data_dir: str, out: str | None = None, as_of: date = CATALOG_DATE,
                     seed: int = 0) -> DataFrame:
    """Write every routed record to its shard file; returns records and bytes per shard."""
    routed = export.videos_to_records(videos(spark, data_dir), as_of, seed).select("shard", "record")
    return write_shards(routed, out or new_work_dir(spark, "shards"), "flat", "overwrite",
                        export.export_params(as_of, seed, "flat"))


def refresh_shards_job(spark: SparkSession, data_dir: str, mode: str = "overwrite", out: str | None = None,
                       as_of: date = CATALOG_DATE, seed: int = 0) -> DataFrame:
    """Write the same routed records twice to one location in ``mode``; report what shards then hold."""
    path = out or new_work_dir(spark, "refresh")
    routed = export.videos_to_records(videos(spark, data_dir), as_of, seed).select("shard", "record")
    params = export.export_params(as_of, seed, "partitioned")
    export.refresh_shards(routed, path, mode, params)
    return export.refresh_shards(routed, path, mode, params)


def read_shards_job(spark: SparkSession, data_dir: str, out: str | None = None, as_of: date = CATALOG_DATE,
                    seed: int = 0) -> DataFrame:
    """Export the table, then read its shards back as ``(shard, record)``."""
    path = out or new_work_dir(spark, "export")
    export.export_videos(videos(spark, data_dir), path, as_of, seed)
    return read_shards(spark, path, "flat")


def export_videos_append_job(spark: SparkSession, data_dir: str, out: str | None = None, as_of: date = CATALOG_DATE,
                             seed: int = 0) -> DataFrame:
    """Append a run to shards that already hold output (a first run is made when ``out`` is new)."""
    path = out or new_work_dir(spark, "append")
    table = videos(spark, data_dir)
    if manifest(spark, path) is None:
        export.export_videos(table, path, as_of, seed, layout="partitioned")
    return export.append_export(table, path, as_of, seed)


def export_videos_resume_job(spark: SparkSession, data_dir: str, out: str | None = None, as_of: date = CATALOG_DATE,
                             seed: int = 0) -> DataFrame:
    """Finish (or redo) the export at ``out`` so it equals one uninterrupted run."""
    return export.resume_export(videos(spark, data_dir), out or new_work_dir(spark, "export"), as_of, seed)


def export_latest_videos_job(spark: SparkSession, data_dir: str, out: str | None = None, as_of: date = CATALOG_DATE,
                             seed: int = 0) -> DataFrame:
    return export.export_latest_videos(videos(spark, data_dir), out or new_work_dir(spark, "export-latest"), as_of, seed)


def export_changed_since_job(spark: SparkSession, data_dir: str, out: str | None = None,
                             since: datetime = DEFAULT_SINCE, as_of: date = CATALOG_DATE, seed: int = 0) -> DataFrame:
    """Append the videos changed after ``since`` to existing shards (a first full export is made
    when ``out`` is new); returns the records added per shard."""
    path = out or new_work_dir(spark, "incremental")
    table = videos(spark, data_dir)
    if manifest(spark, path) is None:
        export.export_latest_videos(table, path, as_of, seed, layout="partitioned")
    return export.export_changed_since(table, path, since, as_of, seed)


def deliver_index_updates_job(spark: SparkSession, data_dir: str, out: str | None = None, since: datetime = DEFAULT_SINCE,
                              as_of: date = CATALOG_DATE, seed: int = 0) -> DataFrame:
    """Append a fresh record to the indexer's files for every video whose metadata or counters changed after ``since``."""
    return index_files.deliver_updates(videos(spark, data_dir), load_table(spark, data_dir, "stat_updates"), out or new_work_dir(spark, "index"),
                                       since, as_of, seed)


def compact_shards_job(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Rid the index files at ``out`` of outdated records; the tables in ``data_dir`` aren't read."""
    return index_files.compact_index(spark, out)


def erase_channel_job(spark: SparkSession, data_dir: str, index: str, out: str | None = None, channel_id: str | None = None) -> DataFrame:
    """Write the tables and the index files at ``index`` anew without a channel (by default the largest) and its videos."""
    tables = {"videos": videos(spark, data_dir), **_tables(spark, data_dir, ["channels", "stat_updates", "web_visits"])}
    return erasure.erase_channel(tables, index, out or new_work_dir(spark, "erased"), channel_id or erasure.largest_channel(tables["videos"]))


def shard_drift_report_job(spark: SparkSession, data_dir: str, out: str | None = None, as_of: date = CATALOG_DATE, seed: int = 0) -> DataFrame:
    """Export the latest versions over the export at ``out``; records added to and removed from each shard."""
    return index_files.replace_export(videos(spark, data_dir), out or new_work_dir(spark, "index"), as_of, seed)


def export_videos_stream_job(spark: SparkSession, data_dir: str, out: str | None = None, as_of: date = CATALOG_DATE,
                             seed: int = 0, files_per_batch: int | None = None) -> DataFrame:
    """Export the video table read as a stream of appended files; returns records per shard."""
    work = out or new_work_dir(spark, "export-stream")
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    stream = scan_video_stream(spark, table_files(data_dir, "videos"), **options)
    query = start_export_stream(stream, f"{work}/shards", f"{work}/checkpoint", as_of, seed)
    query.awaitTermination()
    totals = shard_totals(spark, f"{work}/shards")
    return fill_missing(totals, all_shards(spark), "shard", ["records"])


__all__ = [name for name in dir() if name.endswith("_job")] + ["VIDEO_COLUMNS", "STAT_COUNTERS"]

"""Ready-to-run queries over the landed listing and detail responses: each takes a session
and the folder holding the tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.config import CODE_DEFAULT_COLLECTOR, DEFAULT_COLLECTOR, DEFAULT_SCORING
from trendrank.functions.counters import normalize_duration, publish_time
from trendrank.operators import analytics, ingest, reconcile, repair, scoring
from trendrank.plans import collector_job
from trendrank.session import materialize, prepare_session, work_dir
from trendrank.sources import responses, tables

ITEM_KEY = ("response_id", "position")


def _listings(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return tables.listing_responses(spark, base_dir)


def _categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.video_categories(spark, base_dir)


def _details(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.detail_responses(spark, base_dir)


def _items(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.listing_items(_listings(spark, base_dir), DEFAULT_COLLECTOR.limit)


def successful_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.successful_responses(_listings(spark, base_dir))


def ranking_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.ranking_items(_listings(spark, base_dir))


def ranking_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.ranking_movements(_listings(spark, base_dir))


def newest_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.newest_items(_listings(spark, base_dir))


def limit_per_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return _items(spark, base_dir).select("response_id", "rid", "position", "bvid")


def label_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.label_categories(_listings(spark, base_dir), _categories(spark, base_dir))


def assign_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.assign_rounds(_listings(spark, base_dir))


def listing_response_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.listing_response_health(_listings(spark, base_dir))


def normalize_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    return repair.stat_members(_items(spark, base_dir))


def normalize_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    items = _items(spark, base_dir)
    return items.select(*ITEM_KEY, normalize_duration(F.try_variant_get(F.col("item"), "$.duration", "variant")).alias("duration"))


def publish_times(spark: SparkSession, base_dir: str) -> DataFrame:
    items = _items(spark, base_dir)
    pubdate, ok = publish_time(F.try_variant_get(F.col("item"), "$.pubdate", "variant"), F.col("fetched_at"))
    return items.select(*ITEM_KEY, pubdate.alias("pubdate"), ok.alias("pubdate_ok"))


def flag_zero_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    return repair.with_stat_counters(_items(spark, base_dir)).select(*ITEM_KEY, "is_zero")


def fill_from_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    filled = repair.apply_aliases(repair.with_stat_counters(_items(spark, base_dir)))
    return repair.expand_counters(filled.select(*ITEM_KEY, "counters", "is_zero"))


def drop_zero_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    filled = repair.apply_aliases(repair.with_stat_counters(_items(spark, base_dir)))
    return filled.filter(~F.col("is_zero")).select(*ITEM_KEY, "bvid")


def build_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    built = ingest.build_snapshots(_listings(spark, base_dir), _categories(spark, base_dir))
    return built.select(*ingest.SNAPSHOT_COLUMNS)


def validate_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    built = ingest.build_snapshots(_listings(spark, base_dir), _categories(spark, base_dir))
    return built.select(*ITEM_KEY, "bvid", "reject_reason")


def ingest_listing_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = ingest.ingest_snapshots(_listings(spark, base_dir), _categories(spark, base_dir))
    return rows.select(*ingest.INGEST_COLUMNS)


def round_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.round_markers(_listings(spark, base_dir))


def zero_engagement_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    listings = _listings(spark, base_dir)
    built = ingest.build_snapshots(listings, _categories(spark, base_dir))
    return ingest.zero_engagement_counts(built, listings)


def round_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = ingest.ingest_snapshots(_listings(spark, base_dir), _categories(spark, base_dir))
    return ingest.round_totals(rows)


def first_seen_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = ingest.ingest_snapshots(_listings(spark, base_dir), _categories(spark, base_dir))
    return ingest.first_seen_videos(rows)


def encode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = ingest.ingest_snapshots(_listings(spark, base_dir), _categories(spark, base_dir))
    return ingest.encode_messages(rows)


def message_log(spark: SparkSession, base_dir: str) -> DataFrame:
    listings = _listings(spark, base_dir)
    rows = ingest.ingest_snapshots(listings, _categories(spark, base_dir))
    log = ingest.message_log(rows, ingest.round_markers(listings))
    return log.select("collector_id", "seq", "round_id", "bvid", "category", "is_marker")


def stat_details(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return responses.stat_details(_details(spark, base_dir))


def view_details(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return responses.view_details(_details(spark, base_dir))


def fresh_detail_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    items = _items(spark, base_dir)
    views = responses.view_details(_details(spark, base_dir))
    return repair.fresh_detail_asof(items, views, CODE_DEFAULT_COLLECTOR.detail_ttl_seconds)


def _budgeted(spark: SparkSession, base_dir: str) -> DataFrame:
    items = materialize(repair.with_stat_counters(_items(spark, base_dir)), "listing-items")
    details = _details(spark, base_dir)
    return repair.detail_budget(items, responses.stat_details(details), responses.view_details(details), CODE_DEFAULT_COLLECTOR)


def detail_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    return _budgeted(spark, base_dir).select(*ITEM_KEY, "spent_before", "stat_applied", "view_applied")


def backfill_from_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = repair.backfill(_budgeted(spark, base_dir), "stat_applied", "sd_counters")
    return repair.expand_counters(stats.select(*ITEM_KEY, "counters", "is_zero"))


def backfill_from_views(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = repair.backfill(_budgeted(spark, base_dir), "stat_applied", "sd_counters")
    views = repair.backfill(stats, "view_applied", "vd_counters")
    return repair.expand_counters(views.select(*ITEM_KEY, "counters", "is_zero"))


def ingest_with_detail_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    details = _details(spark, base_dir)
    rows = ingest.ingest_snapshots(
        _listings(spark, base_dir),
        _categories(spark, base_dir),
        CODE_DEFAULT_COLLECTOR,
        responses.stat_details(details),
        responses.view_details(details),
    )
    return rows.select(*ingest.INGEST_COLUMNS)


def publish_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the collector job into a fresh folder and returns the messages it published."""
    out = work_dir(spark, "publish_messages")
    collector_job.run_collector(_listings(spark, base_dir), _categories(spark, base_dir), out)
    return collector_job.published_messages(spark, out)


def trend_reports_from_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the collector job with scoring into a fresh folder and returns the category
    ranking of every collector's rounds."""
    out = work_dir(spark, "trend_reports_from_listings")
    collector_job.run_collector(_listings(spark, base_dir), _categories(spark, base_dir), out, scorer=DEFAULT_SCORING)
    return collector_job.round_reports(spark, out)


def reconcile_topic_with_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    listed = ingest.ingest_snapshots(_listings(spark, base_dir), _categories(spark, base_dir))
    live = scoring.live_snapshots(tables.snapshot_messages(spark, base_dir))
    matched = reconcile.last_published(listed.select(*ITEM_KEY, "bvid", "view", "collect_ts"), live)
    return matched.select(*ITEM_KEY, "bvid", "partition", "offset", "age_us", "view_gap")

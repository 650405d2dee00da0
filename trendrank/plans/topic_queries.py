"""Ready-to-run queries over the landed message topic: each takes a session and the folder
holding the tables, and returns a DataFrame (nothing is collected)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendrank.operators import analytics, fading, replay, reports, scoring, state
from trendrank.plans import jobs
from trendrank.session import prepare_session, work_dir
from trendrank.sources import messages, tables


def _topic(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return tables.snapshot_messages(spark, base_dir)


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages.decode_messages(_topic(spark, base_dir))


def collection_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages.collection_times(_topic(spark, base_dir))


def drop_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    decoded = messages.decode_messages(_topic(spark, base_dir))
    return messages.drop_markers(decoded).select("partition", "offset", "bvid", "category")


def quarantine_bad_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages.quarantine_reasons(_topic(spark, base_dir))


def within_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.within_retention(_topic(spark, base_dir))


def latest_round(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.latest_round(_topic(spark, base_dir))


def latest_round_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.latest_round_size(_topic(spark, base_dir))


def metric_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.metric_deltas(_topic(spark, base_dir))


def decay_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.decay_factors(_topic(spark, base_dir))


def weighted_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.weighted_engagement(_topic(spark, base_dir))


def trend_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.trend_scores(_topic(spark, base_dir))


def score_snapshot_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.score_snapshot_log(_topic(spark, base_dir))


def round_category_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.round_category_reports(_topic(spark, base_dir))


def round_top_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.round_top_videos(_topic(spark, base_dir))


def report_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_labels(_topic(spark, base_dir))


def latest_round_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.latest_round_leaderboard(_topic(spark, base_dir))


def latest_round_top_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.latest_round_top_videos(_topic(spark, base_dir))


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.scored_snapshots(_topic(spark, base_dir))


def hourly_category_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.hourly_category_engagement(_scored(spark, base_dir))


def sliding_window_category_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.sliding_window_category_scores(_scored(spark, base_dir))


def video_trajectories(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.video_trajectories(_scored(spark, base_dir))


def listing_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.listing_sessions(scoring.live_snapshots(_topic(spark, base_dir)))


def duplicate_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.duplicate_listings(scoring.live_snapshots(_topic(spark, base_dir)))


def counter_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.counter_regressions(scoring.with_deltas(scoring.live_snapshots(_topic(spark, base_dir))))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.late_arrivals(scoring.records(_topic(spark, base_dir)))


def producer_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.producer_retries(_topic(spark, base_dir))


def collector_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.collector_runs(scoring.records(_topic(spark, base_dir)))


def round_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.round_coverage(scoring.records(_topic(spark, base_dir)))


def top_videos_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_videos_by_day(_scored(spark, base_dir))


def first_sightings_per_round(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.first_sightings_per_round(scoring.with_deltas(scoring.live_snapshots(_topic(spark, base_dir))))


def approx_distinct_videos_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_distinct_videos_daily(scoring.live_snapshots(_topic(spark, base_dir)))


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_score_quantiles(_scored(spark, base_dir))


def blended_trend_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.blended_trend_score(_scored(spark, base_dir))


def quiet_round_suppression(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.quiet_round_suppression(_scored(spark, base_dir))


def upsert_last_seen_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    return state.upsert_last_seen_counters(_topic(spark, base_dir), tables.scorer_state(spark, base_dir))


def resume_scoring_from_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return state.resume_scoring_from_state(_topic(spark, base_dir), tables.scorer_state(spark, base_dir))


def replay_trigger_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay.replay_trigger_batches(_topic(spark, base_dir))


def batch_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay.batch_audit(_topic(spark, base_dir))


def archive_decoded_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the archive job into a fresh folder of the checkpoint root and returns the
    date-partitioned history table it wrote."""
    out = work_dir(spark, "archive_decoded_snapshots")
    jobs.archive_decoded_snapshots(_topic(spark, base_dir), out)
    return jobs.read_archive(spark, out)


def category_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.category_momentum(_scored(spark, base_dir))


def fit_decay_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return fading.fit_decay_rate(_topic(spark, base_dir))

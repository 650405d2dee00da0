"""Every query with an SQL statement of its result returns the same rows as that SQL (run on
DuckDB over the same tables), on the small tables and on the odd ones (nulls, repeated
rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from trendrank.plans import collector_queries as cq
from trendrank.plans import collector_sql as csql
from trendrank.plans import stream_queries as sq
from trendrank.plans import topic_queries as tq
from trendrank.plans import topic_sql as tsql

CASES = [
    (tq.decode_messages, tsql.DECODED_RECORDS),
    (tq.collection_times, tsql.COLLECTION_INSTANTS),
    (tq.drop_markers, tsql.SNAPSHOT_RECORDS),
    (tq.quarantine_bad_messages, tsql.UNSCORABLE_RECORDS),
    (tq.within_retention, tsql.RETAINED_RECORDS),
    (tq.latest_round, tsql.LATEST_ROUND_ROWS),
    (tq.latest_round_size, tsql.LATEST_ROUND_SIZE),
    (tq.metric_deltas, tsql.COUNTER_GAINS),
    (tq.decay_factors, tsql.DECAY_BY_ARRIVAL_AGE),
    (tq.weighted_engagement, tsql.WEIGHTED_GAINS),
    (tq.trend_scores, tsql.TREND_SCORES),
    (tq.score_snapshot_log, tsql.SCORED_SNAPSHOT_LOG),
    (tq.round_category_reports, tsql.CATEGORY_LEADERBOARD_PER_ROUND),
    (tq.round_top_videos, tsql.TOP_VIDEOS_PER_ROUND),
    (tq.report_labels, tsql.TOP_VIDEO_LABELS),
    (tq.latest_round_leaderboard, tsql.LATEST_CATEGORY_LEADERBOARD),
    (tq.latest_round_top_videos, tsql.LATEST_TOP_VIDEOS),
    (tq.archive_decoded_snapshots, tsql.ARCHIVED_RECORDS),
    (tq.hourly_category_engagement, tsql.ENGAGEMENT_BY_CATEGORY_HOUR),
    (tq.sliding_window_category_scores, tsql.CATEGORY_SCORES_24H_SLIDING_5MIN),
    (tq.video_trajectories, tsql.VIDEO_LIFETIMES),
    (tq.listing_sessions, tsql.PRESENCE_SESSIONS_15MIN),
    (tq.duplicate_listings, tsql.REPEATED_LISTINGS),
    (tq.counter_regressions, tsql.FALLING_COUNTERS),
    (tq.late_arrivals, tsql.LATE_SNAPSHOTS),
    (tq.producer_retries, tsql.REPEATED_MESSAGE_BYTES),
    (tq.collector_runs, tsql.COLLECTOR_RUNS_FROM_MARKERS),
    (tq.round_coverage, tsql.ROUND_COMPLETENESS),
    (tq.top_videos_by_day, tsql.DAILY_TOP10_BY_WEIGHTED_GAIN),
    (tq.first_sightings_per_round, tsql.FIRST_SIGHTINGS_BY_ROUND),
    (tq.category_momentum, tsql.CATEGORY_SCORE_CHANGE_BY_ROUND),
    (tq.upsert_last_seen_counters, tsql.LAST_SEEN_AFTER_MERGE),
    (tq.resume_scoring_from_state, tsql.GAINS_FROM_SAVED_STATE),
    (tq.replay_trigger_batches, tsql.TRIGGER_BATCH_LEADERBOARDS),
    (tq.batch_audit, tsql.TRIGGER_BATCH_AUDIT),
    (tq.fit_decay_rate, tsql.ENGAGEMENT_FADE_BY_CATEGORY),
    (sq.stream_latest_round_reports, tsql.TRIGGER_BATCH_LEADERBOARDS),
    (sq.stream_latest_round_top_videos, tsql.TRIGGER_BATCH_TOP_VIDEOS),
    (sq.land_message_stream, tsql.DISTINCT_TOPIC_RECORDS),
    (sq.stream_deltas, tsql.COUNTER_GAINS),
    (sq.stream_first_seen, tsql.FIRST_SNAPSHOT_PER_VIDEO),
    (sq.stream_round_reports, tsql.CATEGORY_LEADERBOARD_PER_ROUND),
    (cq.successful_responses, csql.SUCCESSFUL_RESPONSES),
    (cq.ranking_items, csql.HOT_LIST_ITEMS),
    (cq.newest_items, csql.NEWEST_LIST_ITEMS),
    (cq.limit_per_listing, csql.FIRST_60_ITEMS),
    (cq.label_categories, csql.LABELED_RESPONSES),
    (cq.assign_rounds, csql.PASS_NUMBERS),
    (cq.listing_response_health, csql.PASS_HEALTH),
    (cq.round_markers, csql.PASS_MARKERS),
    (cq.stat_details, csql.STAT_DETAIL_COUNTERS),
    (cq.view_details, csql.VIEW_DETAIL_COUNTERS),
    (cq.fresh_detail_asof, csql.VIEW_DETAIL_IN_USE),
    (cq.normalize_counters, csql.STAT_MEMBER_VALUES),
    (cq.normalize_durations, csql.DURATION_SECONDS),
    (cq.publish_times, csql.PUBLISH_INSTANTS),
    (cq.flag_zero_engagement, csql.ZERO_FLAGS),
    (cq.fill_from_aliases, csql.ALIAS_FILLED_COUNTERS),
    (cq.drop_zero_engagement, csql.NONZERO_ITEMS),
    (cq.validate_snapshots, csql.VALIDATION_OUTCOMES),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, tables, query, sql):
    base = os.path.join(data_root, tables)
    assert_same(query(spark, base), base, sql)


CORE = [
    (tq.score_snapshot_log, tsql.SCORED_SNAPSHOT_LOG),
    (tq.round_category_reports, tsql.CATEGORY_LEADERBOARD_PER_ROUND),
    (tq.listing_sessions, tsql.PRESENCE_SESSIONS_15MIN),
    (tq.replay_trigger_batches, tsql.TRIGGER_BATCH_LEADERBOARDS),
    (cq.fill_from_aliases, csql.ALIAS_FILLED_COUNTERS),
    (cq.fresh_detail_asof, csql.VIEW_DETAIL_IN_USE),
]


@pytest.mark.slow
@pytest.mark.parametrize("query,sql", CORE, ids=[q.__name__ for q, _ in CORE])
def test_core_queries_at_sf001(spark, data_root, query, sql):
    base = os.path.join(data_root, "sf0.01")
    assert_same(query(spark, base), base, sql)

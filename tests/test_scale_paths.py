"""The skew-splitting paths give exactly the unsplit answers, results do not depend on
partitioning, laws of the data model hold, and batch plans stay on the JVM with pruned scans."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import assert_same
from trendrank.config import COUNTERS, SkewSettings
from trendrank.operators import analytics, ingest, repair, scoring
from trendrank.plans import topic_sql
from trendrank.session import prepare_session
from trendrank.sources import messages, responses, tables

# Split any key with more than 30 rows into slices of about 10 rows.
TINY = SkewSettings(hot_rows=30, slice_rows=10, max_hot_keys=100)


def _topic(spark, data_root, name="odd"):
    prepare_session(spark)
    return tables.snapshot_messages(spark, os.path.join(data_root, name))


def test_split_scored_log_is_exact(spark, data_root):
    raw = _topic(spark, data_root)
    base = os.path.join(data_root, "odd")
    assert_same(scoring.score_snapshot_log(raw, skew=TINY), base, topic_sql.SCORED_SNAPSHOT_LOG)


def test_split_sessions_and_runs_are_exact(spark, data_root):
    raw = _topic(spark, data_root)
    base = os.path.join(data_root, "odd")
    sessions = analytics.listing_sessions(scoring.live_snapshots(raw), skew=TINY)
    assert_same(sessions, base, topic_sql.PRESENCE_SESSIONS_15MIN)
    runs = analytics.collector_runs(scoring.records(raw), skew=SkewSettings(hot_rows=3, slice_rows=2, max_hot_keys=5))
    assert_same(runs, base, topic_sql.COLLECTOR_RUNS_FROM_MARKERS)


def test_partitioning_changes_nothing(spark, data_root):
    raw = _topic(spark, data_root, "sf0.001")
    base = os.path.join(data_root, "sf0.001")
    assert_same(scoring.score_snapshot_log(raw.repartition(13)), base, topic_sql.SCORED_SNAPSHOT_LOG)


def test_gains_sum_to_last_counters(spark, data_root):
    raw = _topic(spark, data_root)
    deltas = scoring.with_deltas(scoring.live_snapshots(raw))
    sums = deltas.groupBy("bvid").agg(*[F.sum(f"{c}_delta").alias(c) for c in COUNTERS])
    last = deltas.groupBy("bvid").agg(
        F.max_by(F.struct(*[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in COUNTERS]), F.struct("timestamp", "partition", "offset")).alias("s")
    ).select("bvid", "s.*")
    mismatched = sums.alias("a").join(last.alias("b"), F.col("a.bvid").eqNullSafe(F.col("b.bvid"))).filter(
        F.greatest(*[F.col(f"a.{c}") != F.col(f"b.{c}") for c in COUNTERS])
    )
    assert sums.count() == last.count() > 0
    assert mismatched.count() == 0


def test_encoding_round_trip(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    prepare_session(spark)
    rows = ingest.ingest_snapshots(tables.listing_responses(spark, base), tables.video_categories(spark, base))
    encoded = rows.select(
        "response_id",
        "position",
        F.col("bvid").alias("e_bvid"), F.col("title").alias("e_title"), F.col("category").alias("e_category"),
        F.col("duration").alias("e_duration"), F.col("round_id").alias("e_round"), F.col("collect_ts").alias("e_ts"),
        *[F.col(c).alias(f"e_{c}") for c in COUNTERS],
        ingest.encode_value(rows).cast("binary").alias("value"),
    ).withColumns({"partition": F.lit(0), "offset": F.col("position").cast("long"), "timestamp": F.col("e_ts")})
    decoded = messages.with_collect_ts(messages.decode(encoded, keep=("e_bvid", "e_title", "e_category", "e_duration", "e_round", "e_ts", *[f"e_{c}" for c in COUNTERS])))
    checks = [("bvid", "e_bvid"), ("title", "e_title"), ("category", "e_category"), ("duration", "e_duration"),
              ("round_id", "e_round"), ("collect_ts", "e_ts"), *[(c, f"e_{c}") for c in COUNTERS]]
    bad = decoded.filter(F.greatest(*[~F.col(a).eqNullSafe(F.col(b)) for a, b in checks]))
    assert encoded.count() == decoded.count() > 0
    assert bad.count() == 0


def test_accepted_plus_rejected_is_built(spark, data_root):
    base = os.path.join(data_root, "odd")
    prepare_session(spark)
    built = ingest.build_snapshots(tables.listing_responses(spark, base), tables.video_categories(spark, base))
    counts = built.groupBy(F.col("reject_reason").isNull().alias("accepted")).count().collect()
    assert sum(r["count"] for r in counts) == built.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_aliases_are_read_only_for_items_without_engagement(spark, data_root):
    prepare_session(spark)
    items = responses.listing_items(tables.listing_responses(spark, os.path.join(data_root, "odd")))
    filled = repair.apply_aliases(repair.with_stat_counters(items)).select("counters")
    assert "THEN zip_with(" in filled._jdf.queryExecution().optimizedPlan().toString()


def test_only_records_with_repeated_bytes_are_decoded(spark, data_root):
    plan = analytics.producer_retries(_topic(spark, data_root))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("from_json(") < plan.index("LeftSemi")

"""Replaying the topic in fixed trigger intervals with latest-round-only scoring.

A streaming scorer that fires every ``trigger_seconds`` sees the records that arrived in
``[b, b + trigger)``. In each such batch it keeps snapshots still within retention at the
batch's end, takes the batch's highest round id ``R``, and scores only rows of round
``R``; only those rows update the per-video last-seen counters. Because batches are fixed
by arrival time, the whole replay is a set of per-batch aggregates plus one ordered scan
of the processed rows, all computed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.config import DEFAULT_SCORING, DEFAULT_SKEW, ScoringSettings, SkewSettings
from trendrank.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND, floor_to
from trendrank.operators import reports, scoring
from trendrank.session import materialize
from trendrank.sources.messages import decode, distinct_records, is_snapshot, with_collect_ts


def batch_start(ts: Column, trigger_seconds: int) -> Column:
    return floor_to(ts, trigger_seconds)


def _batch_end(trigger_seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(F.col("batch_start")) + F.lit(trigger_seconds * MICROS_PER_SECOND))


def batched_records(raw: DataFrame, trigger_seconds: int = 60, copies: bool = True) -> DataFrame:
    """Decoded distinct records with their batch start and parsed collection time. Without
    ``copies``, ``raw`` is known to hold each record once."""
    recs = with_collect_ts(decode(raw, keep=("topic", "partition", "offset", "timestamp")))
    recs = (distinct_records(recs) if copies else recs).drop("topic")
    return recs.withColumn("batch_start", batch_start(F.col("timestamp"), trigger_seconds))


def eligible(recs: DataFrame, trigger_seconds: int, settings: ScoringSettings) -> DataFrame:
    """Snapshots within retention at their batch's end."""
    bound = F.unix_micros(_batch_end(trigger_seconds)) - F.lit(settings.retention_hours * MICROS_PER_HOUR)
    return recs.filter(
        is_snapshot(F.col("category"), settings.marker_category)
        & F.col("collect_ts").isNotNull()
        & (F.unix_micros(F.col("collect_ts")) >= bound)
    )


def chosen_rounds(candidates: DataFrame) -> DataFrame:
    """Per batch: how many snapshots passed retention and the highest round id among them
    (one row per batch; null round when none has an id)."""
    return candidates.groupBy("batch_start").agg(F.count(F.lit(1)).alias("passing"), F.max("round_id").alias("chosen_round"))


def processed_rows(recs: DataFrame, trigger_seconds: int = 60, settings: ScoringSettings = DEFAULT_SCORING) -> DataFrame:
    """The rows of :func:`batched_records` that are scored: each batch's highest round."""
    candidates = eligible(recs, trigger_seconds, settings)
    chosen = chosen_rounds(candidates).filter(F.col("chosen_round").isNotNull())
    # One row per interval of time, however many records there are.
    return candidates.join(F.broadcast(chosen), "batch_start").filter(F.col("round_id") == F.col("chosen_round"))


def scored_batches(
    rows: DataFrame,
    trigger_seconds: int = 60,
    settings: ScoringSettings = DEFAULT_SCORING,
    skew: SkewSettings = DEFAULT_SKEW,
    baseline: DataFrame | None = None,
    stage: bool = True,
) -> DataFrame:
    """Processed rows with their gains and scores, aged until their batch's end. Gains carry
    across batches, and on from ``baseline`` (last-seen counters per ``bvid``) if given.
    ``stage=False`` is for rows that are already stored."""
    deltas = scoring.with_deltas(rows, baseline, skew, stage)
    return scoring.with_scores(deltas, settings, as_of=_batch_end(trigger_seconds))


BATCH = ("batch_start", "round_id")


def replay_trigger_batches(
    raw: DataFrame, trigger_seconds: int = 60, settings: ScoringSettings = DEFAULT_SCORING, skew: SkewSettings = DEFAULT_SKEW
) -> DataFrame:
    """Per batch and category: leaderboard of the batch's chosen round, with gains carried
    across batches through the processed rows only."""
    recs = materialize(batched_records(raw, trigger_seconds))
    scored = scored_batches(processed_rows(recs, trigger_seconds, settings), trigger_seconds, settings, skew)
    return reports.category_leaderboard(scored, group=BATCH).select("batch_start", *reports.CATEGORY_REPORT_COLUMNS)


def batch_audit(
    raw: DataFrame,
    trigger_seconds: int = 60,
    settings: ScoringSettings = DEFAULT_SCORING,
    recs: DataFrame | None = None,
    copies: bool = True,
) -> DataFrame:
    """One row per batch holding any record (junk included): size, collection-time range of
    its decoded records, the chosen round, rows of that round, and the outcome. ``recs`` is
    :func:`batched_records` of ``raw``, where a caller has already stored it."""
    everything = raw.select("topic", "partition", "offset", "timestamp")
    everything = distinct_records(everything) if copies else everything
    sizes = everything.groupBy(batch_start(F.col("timestamp"), trigger_seconds).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("input_rows")
    )
    if recs is None:
        recs = materialize(batched_records(raw, trigger_seconds))
    spans = recs.groupBy("batch_start").agg(F.min("collect_ts").alias("min_collect_ts"), F.max("collect_ts").alias("max_collect_ts"))
    candidates = eligible(recs, trigger_seconds, settings)
    chosen = chosen_rounds(candidates)
    counted = (
        candidates.join(chosen.filter(F.col("chosen_round").isNotNull()), "batch_start")
        .filter(F.col("round_id") == F.col("chosen_round"))
        .groupBy("batch_start")
        .agg(F.count(F.lit(1)).alias("round_rows"))
    )
    out = sizes.join(spans, "batch_start", "left").join(chosen, "batch_start", "left").join(counted, "batch_start", "left")
    outcome = (
        F.when(F.col("chosen_round").isNotNull(), F.lit("scored"))
        .when(F.coalesce(F.col("passing"), F.lit(0)) == 0, F.lit("no_live_snapshots"))
        .otherwise(F.lit("no_round_id"))
    )
    return out.select(
        "batch_start",
        "input_rows",
        "min_collect_ts",
        "max_collect_ts",
        F.col("chosen_round").alias("round_id"),
        F.when(F.col("chosen_round").isNotNull(), F.coalesce(F.col("round_rows"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("round_rows"),
        outcome.alias("outcome"),
    )


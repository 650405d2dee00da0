"""From decoded topic records to scored snapshots.

A *live snapshot* is a decoded video snapshot whose collection time parses and is no more
than the retention period older than its arrival on the topic. Each live snapshot is
differenced against the same video's previous live snapshot in arrival order
(timestamp, partition, offset); gains are weighted and decayed by age.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.config import COUNTERS, DEFAULT_SCORING, DEFAULT_SKEW, ScoringSettings, SkewSettings
from trendrank.functions.scoring import DELTA_COLUMNS, delta_col, weighted_sum
from trendrank.functions.times import MICROS_PER_HOUR, decay_factor, hours_between
from trendrank.operators.ordered import null_safe_key, with_previous
from trendrank.sources.messages import ARRIVAL_ORDER, decode, is_snapshot, with_collect_ts

LIVE_FIELDS = ("bvid", "title", "category", "round_id", "collect_time", "collect_ts", *COUNTERS)

# The only collection-time form accepted when ``ScoringSettings.strict_time`` is set.
STRICT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"


def records(raw: DataFrame) -> DataFrame:
    """Decoded records (copies not yet removed) with their parsed collection time."""
    return with_collect_ts(decode(raw, keep=("partition", "offset", "timestamp")))


def is_live(settings: ScoringSettings = DEFAULT_SCORING) -> Column:
    """Snapshot whose collection time is known and within retention at arrival (inclusive)."""
    window_us = settings.retention_hours * MICROS_PER_HOUR
    return (
        is_snapshot(F.col("category"), settings.marker_category)
        & F.col("collect_ts").isNotNull()
        & (F.unix_micros(F.col("collect_ts")) >= F.unix_micros(F.col("timestamp")) - F.lit(window_us))
    )


def live_snapshots(raw: DataFrame, settings: ScoringSettings = DEFAULT_SCORING) -> DataFrame:
    """Live snapshots with arrival position and the fields scoring needs (copies kept)."""
    return live_from_records(records(raw), settings)


def live_from_records(recs: DataFrame, settings: ScoringSettings = DEFAULT_SCORING) -> DataFrame:
    return recs.filter(is_live(settings)).select("partition", "offset", "timestamp", *LIVE_FIELDS)


def with_deltas(
    live: DataFrame,
    baseline: DataFrame | None = None,
    skew: SkewSettings = DEFAULT_SKEW,
    stage: bool = True,
    keys: Sequence[str] = ("bvid",),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add the seven ``<counter>_delta`` columns and ``first_sighting``; remove copies.

    A gain is the counter minus the same video's previous live counter (nulls as 0),
    grouping by ``keys``, usually ``bvid`` alone (null ids form one group). The first live
    row of a video is measured from ``baseline`` (``keys`` + seven counters) when given,
    else from 0. ``carry`` names columns whose previous values are added as ``prev_<name>``.
    """
    values = [f"_c_{c}" for c in COUNTERS]
    prepared = live.select("*", *[F.coalesce(F.col(c), F.lit(0)).alias(f"_c_{c}") for c in COUNTERS])
    prepared = prepared.withColumn("_baseline", F.lit(False))
    if baseline is not None:
        seeds = baseline.select(
            F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("long").alias("offset"),
            F.lit(None).cast("timestamp").alias("timestamp"),
            *keys,
            *[F.coalesce(F.col(c), F.lit(0)).alias(f"_c_{c}") for c in COUNTERS],
            F.lit(True).alias("_baseline"),
        )
        prepared = prepared.unionByName(seeds, allowMissingColumns=True)
    scanned = with_previous(
        prepared,
        null_safe_key(*map(F.col, keys)),
        ARRIVAL_ORDER,
        [*values, *carry],
        drop_copies=True,
        skew=skew,
        stage=stage,
    )
    scanned = scanned.filter(~F.col("_baseline"))
    out = scanned.select(
        "*",
        *[
            (F.col(f"_c_{c}") - F.coalesce(F.col(f"prev__c_{c}"), F.lit(0))).alias(delta_col(c))
            for c in COUNTERS
        ],
    )
    out = out.withColumn("first_sighting", ~F.col("has_prev"))
    return out.drop("_baseline", "has_prev", *values, *[f"prev_{v}" for v in values])


def with_scores(df: DataFrame, settings: ScoringSettings = DEFAULT_SCORING, as_of: Column | None = None) -> DataFrame:
    """Add ``weighted_engagement_delta``, ``hours``, ``decay_factor`` and ``base_score``.

    Age runs from collection to arrival (``timestamp``), or to ``as_of`` when given.
    """
    until = F.col("timestamp") if as_of is None else as_of
    hours = hours_between(until, F.col("collect_ts"))
    if settings.strict_time and "collect_time" in df.columns:
        hours = F.when(F.col("collect_time").rlike(STRICT_TIME_PATTERN), hours).otherwise(F.lit(0.0))
    return (
        df.withColumn("weighted_engagement_delta", weighted_sum(settings.weights))
        .withColumn("hours", hours)
        .withColumn("decay_factor", decay_factor(F.col("hours"), settings.decay_base, settings.decay_lambda))
        .withColumn("base_score", F.col("weighted_engagement_delta") * F.col("decay_factor"))
    )


def scored_snapshots(
    raw: DataFrame,
    settings: ScoringSettings = DEFAULT_SCORING,
    skew: SkewSettings = DEFAULT_SKEW,
    baseline: DataFrame | None = None,
) -> DataFrame:
    """Every live snapshot with its gains, weighted gain, decay and score."""
    return with_scores(with_deltas(live_snapshots(raw, settings), baseline, skew), settings)


def scored_from_archive(
    archive: DataFrame, settings: ScoringSettings = DEFAULT_SCORING, skew: SkewSettings = DEFAULT_SKEW
) -> DataFrame:
    """Score from the decoded history table written by the archive job instead of the raw
    topic: the JSON is not decoded again, the input is already stored columnar rows (so it
    is not staged again), and filters on ``collect_date`` prune whole partitions."""
    live = live_from_records(archive, settings)
    return with_scores(with_deltas(live, None, skew, stage=False), settings)


SCORE_LOG_COLUMNS = (
    "partition",
    "offset",
    "bvid",
    "title",
    "category",
    "round_id",
    "collect_ts",
    *DELTA_COLUMNS,
    "weighted_engagement_delta",
    "decay_factor",
    "base_score",
)


def score_snapshot_log(raw: DataFrame, settings: ScoringSettings = DEFAULT_SCORING, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """The whole log scored: one row per live snapshot, every round."""
    return scored_snapshots(raw, settings, skew).select(*SCORE_LOG_COLUMNS)


def metric_deltas(raw: DataFrame, settings: ScoringSettings = DEFAULT_SCORING, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    return with_deltas(live_snapshots(raw, settings), None, skew).select("partition", "offset", "bvid", *DELTA_COLUMNS)


def decay_factors(raw: DataFrame, settings: ScoringSettings = DEFAULT_SCORING) -> DataFrame:
    """Decay per live snapshot from its age at arrival; needs no gains, so no shuffle."""
    live = live_snapshots(raw, settings).dropDuplicates(["partition", "offset"])
    hours = hours_between(F.col("timestamp"), F.col("collect_ts"))
    return live.select(
        "partition",
        "offset",
        hours.alias("hours"),
        decay_factor(hours, settings.decay_base, settings.decay_lambda).alias("decay_factor"),
    )


def weighted_engagement(raw: DataFrame, settings: ScoringSettings = DEFAULT_SCORING, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    scored = with_deltas(live_snapshots(raw, settings), None, skew)
    return scored.select("partition", "offset", weighted_sum(settings.weights).alias("weighted_engagement_delta"))


def trend_scores(raw: DataFrame, settings: ScoringSettings = DEFAULT_SCORING, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    return scored_snapshots(raw, settings, skew).select(
        "partition", "offset", "bvid", "category", "round_id", "weighted_engagement_delta", "decay_factor", "base_score"
    )


"""Per-video last-seen counters: merging new observations into saved state, and scoring
that resumes from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.config import COUNTERS, DEFAULT_SKEW, SkewSettings
from trendrank.functions.scoring import DELTA_COLUMNS
from trendrank.operators import scoring
from trendrank.sources.messages import ARRIVAL_ORDER

STATE_COLUMNS = ("bvid", *COUNTERS, "updated_at")


def last_observed(live: DataFrame) -> DataFrame:
    """Each video's last live snapshot in arrival order: seven counters (nulls as 0) and
    its collection time. A grouped ``max_by``, so partial aggregation absorbs hot videos."""
    payload = F.struct(*[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in COUNTERS], F.col("collect_ts").alias("updated_at"))
    last = (
        live.filter(F.col("bvid").isNotNull())
        .groupBy("bvid")
        .agg(F.max_by(payload, F.struct(*[F.col(c) for c in ARRIVAL_ORDER])).alias("s"))
    )
    return last.select("bvid", "s.*")


def upsert_last_seen(state: DataFrame, observed: DataFrame) -> DataFrame:
    """Merge: a video's row becomes its newest observation when the state has no row for
    it or the observation was collected after ``updated_at``; otherwise the saved row
    stays. One row per video of either side (both sides have one row per video)."""
    s = state.select(*[F.col(c).alias(f"s_{c}") for c in STATE_COLUMNS])
    o = observed.select(*[F.col(c).alias(f"o_{c}") for c in STATE_COLUMNS])
    merged = s.join(o, F.col("s_bvid") == F.col("o_bvid"), "full_outer")
    take_new = F.col("o_bvid").isNotNull() & (
        F.col("s_bvid").isNull() | (F.col("o_updated_at") > F.col("s_updated_at"))
    )
    return merged.select(
        *[F.when(take_new, F.col(f"o_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in STATE_COLUMNS]
    )


def upsert_last_seen_counters(raw: DataFrame, state: DataFrame) -> DataFrame:
    return upsert_last_seen(state, last_observed(scoring.live_snapshots(raw)))


def resume_scoring_from_state(raw: DataFrame, state: DataFrame, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Gains measured from the saved counters for videos the state knows, from 0 otherwise."""
    deltas = scoring.with_deltas(scoring.live_snapshots(raw), baseline=state.select("bvid", *COUNTERS), skew=skew)
    return deltas.select("partition", "offset", "bvid", *DELTA_COLUMNS)

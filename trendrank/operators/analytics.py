"""Descriptive analytics over the decoded topic and the scored snapshot log.

Everything here is a grouped aggregate (partial aggregation before the shuffle, so a hot
video or category only adds map-side work) or an ordered scan through the skew-split
helpers in :mod:`trendrank.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendrank.config import COUNTERS, DEFAULT_SKEW, MARKER_CATEGORY, SkewSettings
from trendrank.functions.scoring import raw_delta_sum
from trendrank.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND, utc_date, utc_hour
from trendrank.operators.ordered import null_safe_key, with_carried, with_previous
from trendrank.sources.messages import ARRIVAL_ORDER, decode, distinct_records, has_value, is_snapshot
from trendrank.sources.responses import ranked_items


def hourly_category_engagement(scored: DataFrame) -> DataFrame:
    """Per category and UTC hour of collection: rows, distinct videos, weighted and raw gains."""
    return scored.groupBy("category", utc_hour(F.col("collect_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("bvid")).alias("videos"),
        F.sum("weighted_engagement_delta").alias("weighted_gain"),
        F.sum(raw_delta_sum()).alias("raw_gain"),
    )


def slot_totals(scored: DataFrame, slide_seconds: int = 300) -> DataFrame:
    """Rows and summed score per category and ``slide_seconds`` slot of collection time."""
    slide_us = slide_seconds * MICROS_PER_SECOND
    return scored.groupBy(
        "category", F.floor(F.unix_micros(F.col("collect_ts")) / F.lit(slide_us)).alias("slot")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("base_score").alias("s"))


def sliding_sums(slots: DataFrame, size_seconds: int = 86_400, slide_seconds: int = 300) -> DataFrame:
    """Windows ``[start, start + size)`` for every start on the slide grid, from per-slot
    totals (``category, slot, n, s``): each occupied slot adds to the ``size / slide`` windows
    that hold it, so work grows with the number of occupied slots, not rows x windows."""
    slide_us = slide_seconds * MICROS_PER_SECOND
    span = size_seconds // slide_seconds  # slots per window
    start = F.explode(F.sequence(F.col("slot") - F.lit(span - 1), F.col("slot"))).alias("slot")
    windows = slots.select("category", start, "n", "s").groupBy("category", "slot").agg(
        F.sum("n").alias("cnt"), F.sum("s").alias("sum_score")
    )
    start_us = F.col("slot") * F.lit(slide_us)
    return windows.select(
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + F.lit(size_seconds * MICROS_PER_SECOND)).alias("window_end"),
        "category",
        F.col("cnt").cast("long").alias("cnt"),
        "sum_score",
        (F.col("sum_score") / F.col("cnt")).alias("avg_score"),
    )


def sliding_window_category_scores(scored: DataFrame, size_seconds: int = 86_400, slide_seconds: int = 300) -> DataFrame:
    """Category scores over ``size``-long windows sliding every ``slide``: every live
    snapshot counts in each window holding its collection time."""
    return sliding_sums(slot_totals(scored, slide_seconds), size_seconds, slide_seconds)


def _arrival_key() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def video_trajectories(scored: DataFrame) -> DataFrame:
    """Per video: first and last sighting, snapshot, category and round counts, the views
    on its last row in arrival order, and its total weighted gain."""
    return (
        scored.filter(F.col("bvid").isNotNull())
        .groupBy("bvid")
        .agg(
            F.min("collect_ts").alias("first_seen"),
            F.max("collect_ts").alias("last_seen"),
            F.count(F.lit(1)).alias("snapshots"),
            F.count_distinct("category").alias("categories"),
            F.count_distinct("round_id").alias("rounds"),
            F.max_by(F.coalesce(F.col("view"), F.lit(0)), _arrival_key()).alias("last_view"),
            F.sum("weighted_engagement_delta").alias("weighted_gain"),
        )
    )


def listing_sessions(live: DataFrame, gap_seconds: int = 900, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Runs of a video's presence in a category with no gap above ``gap_seconds``."""
    rows = live.filter(F.col("bvid").isNotNull())
    key = null_safe_key(F.col("bvid"), F.col("category"))
    order = ["collect_ts", *ARRIVAL_ORDER]
    scanned = with_previous(rows, key, order, ["collect_ts"], drop_copies=True, skew=skew)
    gap_us = gap_seconds * MICROS_PER_SECOND
    starts = scanned.withColumn(
        "_start",
        F.when(
            ~F.col("has_prev")
            | (F.unix_micros(F.col("collect_ts")) - F.unix_micros(F.col("prev_collect_ts")) > F.lit(gap_us)),
            F.col("collect_ts"),
        ),
    ).drop("has_prev", "prev_collect_ts")
    filled = with_carried(starts, null_safe_key(F.col("bvid"), F.col("category")), order, "_start", "session_start", skew=skew)
    return filled.groupBy("bvid", "category", "session_start").agg(
        F.max("collect_ts").alias("session_end"), F.count(F.lit(1)).alias("snapshots")
    )


def duplicate_listings(live: DataFrame) -> DataFrame:
    """Videos listed more than once in one category and round (distinct records)."""
    distinct = live.filter(F.col("bvid").isNotNull()).dropDuplicates(["partition", "offset"])
    return (
        distinct.groupBy("round_id", "category", "bvid")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def counter_regressions(deltas: DataFrame) -> DataFrame:
    """One row per counter that fell since the video's previous live snapshot."""
    pairs = F.array(*[F.struct(F.lit(c).alias("counter"), F.col(f"{c}_delta").alias("delta")) for c in COUNTERS])
    return (
        deltas.filter(~F.col("first_sighting"))
        .select("partition", "offset", "bvid", F.inline(pairs))
        .filter(F.col("delta") < 0)
    )


def late_arrivals(records: DataFrame, lag_hours: int = 1, retention_hours: int = 24) -> DataFrame:
    """Snapshots that reached the topic more than ``lag_hours`` after collection."""
    snaps = records.filter(is_snapshot(F.col("category")) & F.col("collect_ts").isNotNull())
    lag_us = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("collect_ts"))
    late = snaps.select("partition", "offset", "bvid", lag_us.alias("lag_us")).filter(
        F.col("lag_us") > F.lit(lag_hours * MICROS_PER_HOUR)
    )
    return late.dropDuplicates(["partition", "offset"]).withColumn(
        "expired", F.col("lag_us") > F.lit(retention_hours * MICROS_PER_HOUR)
    )


def producer_retries(raw: DataFrame) -> DataFrame:
    """Groups of distinct records whose value bytes are equal, with the first one by arrival.

    Few values occur more than once: their hashes are found first, and only records with such
    a hash are decoded and compared byte by byte."""
    hashed = raw.filter(has_value(F.col("value"))).withColumn("_hash", F.xxhash64("value"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1)
    # Only the few hashes are held in memory, so the records need no sorting.
    suspects = hashed.join(repeated.select("_hash").hint("shuffle_hash"), "_hash", "left_semi")
    decoded = distinct_records(decode(suspects, keep=("topic", "partition", "offset", "timestamp", "value")))
    return (
        decoded.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min_by(F.struct("partition", "offset", "bvid"), _arrival_key()).alias("first"),
        )
        .filter(F.col("copies") >= 2)
        .select(
            F.col("first.partition").alias("first_partition"),
            F.col("first.offset").alias("first_offset"),
            F.col("first.bvid").alias("bvid"),
            "copies",
        )
    )


def collector_runs(records: DataFrame, marker_category: str = MARKER_CATEGORY, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Collector runs found from round markers: a run starts where the round id drops."""
    markers = records.filter(
        (F.col("category") == F.lit(marker_category)) & F.col("round_id").isNotNull() & F.col("collect_ts").isNotNull()
    )
    order = ["collect_ts", *ARRIVAL_ORDER]
    everything = F.lit("all")
    scanned = with_previous(markers, everything, order, ["round_id"], drop_copies=True, skew=skew)
    starts = scanned.withColumn(
        "_run",
        F.when(~F.col("has_prev") | (F.col("round_id") < F.col("prev_round_id")), F.struct(*[F.col(c) for c in order])),
    ).drop("has_prev", "prev_round_id")
    filled = with_carried(starts, everything, order, "_run", "run", skew=skew)
    runs = filled.groupBy("run").agg(
        F.min("round_id").alias("first_round_id"),
        F.max("round_id").alias("last_round_id"),
        F.min("collect_ts").alias("started"),
        F.max("collect_ts").alias("ended"),
        F.count(F.lit(1)).alias("markers"),
    )
    return runs.select(
        F.row_number().over(Window.orderBy("run")).alias("run_no"),
        "first_round_id",
        "last_round_id",
        "started",
        "ended",
        "markers",
    )


def round_coverage(records: DataFrame, marker_category: str = MARKER_CATEGORY) -> DataFrame:
    """Per round id: categories reached, snapshot and marker counts, collection-time span."""
    distinct = records.filter(F.col("round_id").isNotNull()).dropDuplicates(["partition", "offset"])
    snap = is_snapshot(F.col("category"), marker_category)
    return distinct.groupBy("round_id").agg(
        F.count_distinct(F.when(snap, F.col("category"))).alias("categories"),
        F.count_if(snap).alias("snapshots"),
        F.count_if(F.col("category") == F.lit(marker_category)).alias("markers"),
        F.min(F.when(snap, F.col("collect_ts"))).alias("first_collect_ts"),
        F.max(F.when(snap, F.col("collect_ts"))).alias("last_collect_ts"),
    )


def top_videos_by_day(scored: DataFrame, n: int = 10) -> DataFrame:
    """Daily top ``n`` videos of each category by weighted gain (no decay)."""
    daily = (
        scored.filter(F.col("bvid").isNotNull())
        .groupBy(utc_date(F.col("collect_ts")).alias("day"), "category", "bvid")
        .agg(F.sum("weighted_engagement_delta").alias("weighted_gain"))
    )
    w = Window.partitionBy("day", "category").orderBy(F.col("weighted_gain").desc(), F.col("bvid").asc())
    return daily.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n)


def first_sightings_per_round(deltas: DataFrame) -> DataFrame:
    """Per round id: live rows, rows that are their video's first live snapshot, and the share."""
    agg = (
        deltas.filter(F.col("round_id").isNotNull())
        .groupBy("round_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("first_sighting")).alias("first_sightings"))
    )
    return agg.withColumn("first_share", F.col("first_sightings") / F.col("rows"))


def approx_distinct_videos_daily(live: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct videos per UTC day and category (mergeable sketches,
    so no exact distinct set is ever gathered in one place)."""
    return (
        live.filter(F.col("bvid").isNotNull())
        .groupBy(utc_date(F.col("collect_ts")).alias("day"), "category")
        .agg(F.approx_count_distinct("bvid", rsd).cast("double").alias("videos_est"))
    )


def approx_score_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per round id: exact row count and approximate 50th, 90th and 99th score percentiles
    (Greenwald-Khanna sketches merged across partitions; values are actual scores)."""
    q = F.percentile_approx("base_score", [0.5, 0.9, 0.99], accuracy)
    agg = scored.filter(F.col("round_id").isNotNull()).groupBy("round_id").agg(
        F.count(F.lit(1)).alias("cnt"), q.alias("q")
    )
    return agg.select("round_id", "cnt", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def blended_trend_score(
    scored: DataFrame,
    coef_log_view: float = 0.4,
    coef_log_weighted: float = 0.4,
    coef_ratio: float = 0.2,
    momentum_clip: float = 0.5,
) -> DataFrame:
    """A log-scaled blend of audience size, weighted gain and growth momentum, decayed.

    ``log_view = ln(1 + max(view, 0))``; ``log_weighted`` is the signed ``ln(1 + |gain|)``
    of the weighted gain; ``growth_ratio`` is the view gain over the previous views (at
    least 1), and ``momentum`` is that ratio clipped to ``[-clip, clip]``. The blend is
    ``coef_log_view * log_view + coef_log_weighted * log_weighted + coef_ratio * momentum``,
    multiplied by the snapshot's decay factor.
    """
    views = F.coalesce(F.col("view"), F.lit(0))
    prev_views = views - F.col("view_delta")
    w = F.col("weighted_engagement_delta")
    out = scored.select(
        "partition",
        "offset",
        "bvid",
        "category",
        "round_id",
        F.log1p(F.greatest(views, F.lit(0)).cast("double")).alias("log_view"),
        (F.signum(w) * F.log1p(F.abs(w))).alias("log_weighted"),
        (F.col("view_delta").cast("double") / F.greatest(prev_views, F.lit(1)).cast("double")).alias("growth_ratio"),
        "decay_factor",
    )
    out = out.withColumn("momentum", F.least(F.greatest(F.col("growth_ratio"), F.lit(-momentum_clip)), F.lit(momentum_clip)))
    blend = (
        F.lit(coef_log_view) * F.col("log_view")
        + F.lit(coef_log_weighted) * F.col("log_weighted")
        + F.lit(coef_ratio) * F.col("momentum")
    )
    return out.withColumn("blended_score", blend * F.col("decay_factor")).drop("decay_factor")


def quiet_round_suppression(scored: DataFrame, min_nonzero_categories: int = 2, min_total_raw: int = 10) -> DataFrame:
    """Per round id: categories, categories with any non-zero raw gain, the round's raw total,
    and whether the round is quiet (too few non-zero categories or too small a total)."""
    per_cat = scored.groupBy("round_id", "category").agg(F.sum(raw_delta_sum()).alias("raw"))
    rounds = per_cat.groupBy("round_id").agg(
        F.count(F.lit(1)).alias("categories"),
        F.count_if(F.col("raw") != 0).alias("nonzero_categories"),
        F.sum("raw").alias("raw_total"),
    )
    reason = F.when(F.col("nonzero_categories") < min_nonzero_categories, F.lit("few_nonzero_categories")).when(
        F.col("raw_total") < min_total_raw, F.lit("small_raw_total")
    )
    return rounds.withColumn("reason", reason).withColumn("quiet", F.col("reason").isNotNull())


def suppress_quiet_rounds(report: DataFrame, decisions: DataFrame) -> DataFrame:
    """Keep report rows of rounds that are not quiet (joins one row per round id)."""
    loud = decisions.filter(~F.col("quiet")).select("round_id")
    return report.join(loud, report["round_id"].eqNullSafe(loud["round_id"]), "left_semi")


def category_momentum(scored: DataFrame) -> DataFrame:
    """Per category and round: the average trend score, the average in the category's
    previous round (rounds ordered by their earliest collection time, then round id), and
    the change between them, to spot categories heating up or cooling down.

    The ordered window runs over the per-round, per-category summary, whose size grows
    with the number of rounds, not with the number of snapshots."""
    summary = scored.groupBy("round_id", "category").agg(
        F.min("collect_ts").alias("round_start"), F.avg("base_score").alias("avg_score")
    )
    w = Window.partitionBy("category").orderBy(F.col("round_start"), F.col("round_id").asc_nulls_first())
    return (
        summary.withColumn("prev_avg_score", F.lag("avg_score").over(w))
        .withColumn("momentum", F.col("avg_score") - F.col("prev_avg_score"))
        .select("round_id", "category", "round_start", "avg_score", "prev_avg_score", "momentum")
    )


def ranking_movements(listings: DataFrame) -> DataFrame:
    """Videos that entered, left, climbed or fell in each hot list since the one before it of
    the same collector and category. Failed and empty lists are passed over; a first list
    has nothing to be compared with. A video listed twice counts with its best position."""
    items = ranked_items(listings).filter(F.col("bvid").isNotNull())
    best = items.groupBy("collector_id", "rid", "fetched_at", "response_id", "bvid").agg(F.min("position").alias("position"))
    series = Window.partitionBy("collector_id", "rid").orderBy("fetched_at", "response_id")
    lists = best.select("collector_id", "rid", "fetched_at", "response_id").distinct()
    lists = lists.select(
        "response_id",
        F.lag("response_id").over(series).isNotNull().alias("compared"),
        F.lead("response_id").over(series).alias("following"),
    )
    placed = best.join(lists, "response_id")
    nowhere = F.lit(None).cast("int")
    now = placed.filter("compared").select("response_id", "rid", "bvid", "position", nowhere.alias("previous_position"))
    before = placed.filter(F.col("following").isNotNull()).select(
        F.col("following").alias("response_id"), "rid", "bvid", nowhere.alias("position"), F.col("position").alias("previous_position")
    )
    pairs = now.union(before).groupBy("response_id", "rid", "bvid").agg(
        F.min("position").cast("int").alias("position"), F.min("previous_position").cast("int").alias("previous_position")
    )
    change = F.col("position") - F.col("previous_position")
    movement = (
        F.when(F.col("previous_position").isNull(), "entered")
        .when(F.col("position").isNull(), "left")
        .when(change < 0, "up")
        .when(change > 0, "down")
        .otherwise("same")
    )
    return pairs.withColumn("movement", movement)

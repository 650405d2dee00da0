"""Repairing listing items whose seven counters sum to zero.

The collector's per-listing loop (stat detail, then view detail, then top-level aliases,
with a lookup budget per listing) is expressed as joins and windows:

* the stat detail is the earliest successful one of the same pass and video;
* the view detail is an as-of match: a cached lookup younger than the time-to-live, else
  the next lookup of the same pass (a bucketed range join, so a hot video never pairs
  every item with every lookup);
* the budget is a running sum of lookup costs over earlier items of the listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendrank.config import COUNTER_ALIASES, COUNTERS, DEFAULT_COLLECTOR, CollectorSettings
from trendrank.functions.counters import normalize_counter, normalize_many
from trendrank.functions.times import MICROS_PER_SECOND
from trendrank.session import materialize

ITEM_KEY = ("response_id", "position")


def let(value: Column, body) -> Column:
    """Bind ``value`` once and use it freely in ``body`` (a one-element ``transform``), so
    the optimizer never copies the value's expression into each use."""
    return F.transform(F.array(value), body)[0]


def all_zero(counters: Column) -> Column:
    """The seven counters (nulls as 0) sum to zero; opposite signs may cancel."""
    return F.aggregate(counters, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0))) == 0


def expand_counters(df: DataFrame, source: str = "counters") -> DataFrame:
    """Replace the ``counters`` array by the seven named columns."""
    others = [c for c in df.columns if c != source and c not in COUNTERS]
    return df.select(*others, *[F.col(source)[i].alias(c) for i, c in enumerate(COUNTERS)])


def with_stat_counters(items: DataFrame, parse_suffixes: bool = True) -> DataFrame:
    """``counters``: the seven counters from each item's ``stat`` object (absent members as
    0), as one array in counter order; ``is_zero``: they sum to zero."""
    values = F.array(*[F.try_variant_get(F.col("item"), f"$.stat.{c}", "variant") for c in COUNTERS])
    out = items.withColumn("counters", normalize_many(values, parse_suffixes))
    return out.withColumn("is_zero", all_zero(F.col("counters")))


def stat_members(items: DataFrame, parse_suffixes: bool = True) -> DataFrame:
    """One row per member of each item's ``stat`` object, named exactly, value normalized."""
    members = F.try_variant_get(F.col("item"), "$.stat", "map<string,variant>")
    exploded = items.select("response_id", "position", F.explode(members).alias("counter", "raw"))
    return exploded.select("response_id", "position", "counter", normalize_counter(F.col("raw"), parse_suffixes).alias("value"))


def apply_aliases(df: DataFrame, parse_suffixes: bool = True) -> DataFrame:
    """For items whose counters sum to zero, each counter at or below 0 takes the first
    top-level alias member (in priority order) that normalizes above 0; ``is_zero`` is then
    recomputed."""
    groups = F.array(
        *[
            normalize_many(F.array(*[F.try_variant_get(F.col("item"), f"$.{a}", "variant") for a in COUNTER_ALIASES[c]]), parse_suffixes)
            for c in COUNTERS
        ]
    )

    def fill(c: Column) -> Column:
        # Most items are not zero, and for those no alias is read.
        filled = F.zip_with(
            c, groups, lambda v, g: F.when(v <= 0, F.coalesce(F.try_element_at(F.filter(g, lambda x: x > 0), F.lit(1)), v)).otherwise(v)
        )
        return F.when(all_zero(c), filled).otherwise(c)

    out = df.withColumn("counters", let(F.col("counters"), fill))
    return out.withColumn("is_zero", all_zero(F.col("counters")))


def first_stat_details(stat_details: DataFrame) -> DataFrame:
    """The earliest successful stat detail per (collector, pass, video)."""
    payload = F.struct(
        F.col("response_id").alias("sd_response_id"),
        F.col("non_empty").alias("sd_non_empty"),
        F.array(*[F.col(c) for c in COUNTERS]).alias("sd_counters"),
    )
    first = stat_details.groupBy("collector_id", "pass_started_at", "bvid").agg(
        F.min_by(payload, F.struct("fetched_at", "response_id")).alias("sd")
    )
    return first.select("collector_id", "pass_started_at", "bvid", "sd.*")


def fresh_detail_asof(items: DataFrame, view_details: DataFrame, ttl_seconds: int = 600) -> DataFrame:
    """Per item with a video id: the view detail the collector would use.

    Reuse: the latest lookup of the same collector and video fetched at most ``ttl``
    before the listing (strictly younger than ``ttl``). Otherwise the earliest lookup of
    the same pass fetched after the listing. Lookups are bucketed by ``ttl`` so each item
    meets only the lookups of two buckets.
    """
    ttl_us = ttl_seconds * MICROS_PER_SECOND
    keyed = items.filter(F.col("bvid").isNotNull()).select(
        "response_id", "position", "collector_id", "pass_started_at", "bvid", F.unix_micros("fetched_at").alias("t")
    )
    cands = view_details.select(
        F.col("response_id").alias("detail_response_id"),
        "collector_id",
        "pass_started_at",
        "bvid",
        F.unix_micros("fetched_at").alias("f"),
    )
    item_buckets = keyed.withColumn(
        "bucket", F.explode(F.array(F.floor(F.col("t") / ttl_us) - 1, F.floor(F.col("t") / ttl_us)))
    )
    cand_buckets = cands.withColumn("bucket", F.floor(F.col("f") / ttl_us)).drop("pass_started_at")
    reuse = (
        item_buckets.join(cand_buckets, ["collector_id", "bvid", "bucket"])
        .filter((F.col("f") <= F.col("t")) & (F.col("t") - F.col("f") < ttl_us))
        .groupBy(*ITEM_KEY)
        .agg(F.max_by("detail_response_id", F.struct("f", "detail_response_id")).alias("reused"))
    )
    fresh = (
        keyed.join(cands, ["collector_id", "pass_started_at", "bvid"])
        .filter(F.col("f") > F.col("t"))
        .groupBy(*ITEM_KEY)
        .agg(F.min_by("detail_response_id", F.struct("f", "detail_response_id")).alias("fresh"))
    )
    return (
        keyed.select(*ITEM_KEY)
        .join(reuse, list(ITEM_KEY), "left")
        .join(fresh, list(ITEM_KEY), "left")
        .select(*ITEM_KEY, F.coalesce("reused", "fresh").alias("detail_response_id"))
    )


def detail_budget(
    items: DataFrame,
    stat_details: DataFrame,
    view_details: DataFrame,
    settings: CollectorSettings = DEFAULT_COLLECTOR,
) -> DataFrame:
    """Per item (with stat counters and ``is_zero``): which detail lookups repair it.

    ``c1``: zero and its stat detail is non-empty. ``z2``: still zero once that detail's
    counters replace its own (when ``c1``). ``c2``: ``z2`` and its view detail is non-empty.
    ``spent_before`` sums ``c1 + c2`` over earlier items of the listing; a lookup applies
    only while the budget lasts. Adds ``sd_counters``/``vd_counters`` for the backfills.
    """
    sd = first_stat_details(stat_details)
    fresh = fresh_detail_asof(items, view_details, settings.detail_ttl_seconds)
    vd = view_details.select(
        F.col("response_id").alias("detail_response_id"),
        F.col("non_empty").alias("vd_non_empty"),
        F.array(*[F.col(c) for c in COUNTERS]).alias("vd_counters"),
    )
    joined = (
        items.join(sd, ["collector_id", "pass_started_at", "bvid"], "left")
        .join(fresh, list(ITEM_KEY), "left")
        .join(vd, "detail_response_id", "left")
    )
    c1 = F.col("is_zero") & F.coalesce(F.col("sd_non_empty"), F.lit(False))
    after_stat = F.zip_with(F.col("sd_counters"), F.col("counters"), lambda d, c: F.coalesce(d, c))
    z2 = F.when(c1, all_zero(after_stat)).otherwise(F.col("is_zero"))
    c2 = z2 & F.coalesce(F.col("vd_non_empty"), F.lit(False))
    costed = joined.withColumn("c1", c1.cast("int")).withColumn("c2", c2.cast("int"))
    w = Window.partitionBy("response_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum(F.col("c1") + F.col("c2")).over(w), F.lit(0)).cast("int")
    budget = settings.detail_budget
    return (
        costed.withColumn("spent_before", spent)
        .withColumn("stat_applied", (F.col("c1") == 1) & (F.col("spent_before") < budget))
        .withColumn("view_applied", (F.col("c2") == 1) & (F.col("spent_before") + F.col("c1") < budget))
    )


def backfill(df: DataFrame, applied: str, detail: str) -> DataFrame:
    """Where ``applied``, each detail counter that is a number replaces the item's own;
    ``is_zero`` is recomputed."""
    replaced = F.zip_with(F.col(detail), F.col("counters"), lambda d, c: F.coalesce(d, c))
    out = df.withColumn("counters", F.when(F.col(applied), replaced).otherwise(F.col("counters")))
    return out.withColumn("is_zero", all_zero(F.col("counters")))


_DETAIL_SCHEMA = (
    "response_id bigint, collector_id int, pass_started_at timestamp, bvid string, fetched_at timestamp, "
    "non_empty boolean, " + ", ".join(f"`{c}` bigint" for c in COUNTERS)
)


def repaired_counters(
    items: DataFrame,
    stat_details: DataFrame | None,
    view_details: DataFrame | None,
    settings: CollectorSettings = DEFAULT_COLLECTOR,
) -> DataFrame:
    """Final ``counters`` and ``is_zero`` of each item under ``settings``: detail lookups
    (when enabled), then aliases (when enabled), each only for items still zero."""
    counted = with_stat_counters(items, settings.parse_suffixes)
    if settings.stat_details or settings.view_details:
        # The items feed the as-of match, the budget and both backfills: store them once.
        counted = materialize(counted, "listing-items")
        empty = items.sparkSession.createDataFrame([], _DETAIL_SCHEMA)
        stats = stat_details if settings.stat_details and stat_details is not None else empty
        views = view_details if settings.view_details and view_details is not None else empty
        budgeted = detail_budget(counted, stats, views, settings)
        repaired = backfill(backfill(budgeted, "stat_applied", "sd_counters"), "view_applied", "vd_counters")
        counted = repaired.drop("sd_response_id", "sd_non_empty", "sd_counters", "vd_non_empty", "vd_counters", "detail_response_id", "c1", "c2")
    if settings.alias_fallback:
        counted = apply_aliases(counted, settings.parse_suffixes)
    return counted

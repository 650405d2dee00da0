"""From landed listing responses to validated snapshots, wire messages and round markers.

Rounds are the collector's passes, numbered per collector by start time. Everything is
keyed by ``(response_id, position)``; no step orders a whole collector's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendrank.config import (
    COUNTERS,
    DEFAULT_COLLECTOR,
    DEFAULT_TITLE,
    MARKER_CATEGORY,
    MARKER_NAME,
    WIRE_ZONE,
    CollectorSettings,
)
from trendrank.functions.counters import normalize_duration, publish_time, variant_type
from trendrank.operators import repair
from trendrank.sources import responses

SNAPSHOT_COLUMNS = (
    "response_id",
    "position",
    "bvid",
    "title",
    "pubdate",
    "pubdate_ok",
    "category",
    "duration",
    *COUNTERS,
    "engagement",
    "collect_ts",
)

INGEST_COLUMNS = (
    "collector_id",
    "round_id",
    "response_id",
    "position",
    "bvid",
    "title",
    "pubdate",
    "category",
    "duration",
    *COUNTERS,
    "engagement",
    "collect_ts",
)


def label_categories(listings: DataFrame, categories: DataFrame) -> DataFrame:
    """Successful responses with the requested category's name and visiting order.
    The category table is a fixed 20-row dimension, so it is broadcast."""
    ok = responses.successful_responses(listings)
    return ok.join(F.broadcast(categories), "rid", "inner").select("response_id", "rid", "category", "category_order")


def assign_rounds(listings: DataFrame) -> DataFrame:
    """Each collector's passes (every landed response counts, failed or not) numbered from
    1 by start time. One row per pass, so the per-collector window is small."""
    passes = listings.select("collector_id", "pass_started_at").distinct()
    w = Window.partitionBy("collector_id").orderBy("pass_started_at")
    return passes.withColumn("round_id", F.row_number().over(w).cast("bigint"))


def continue_rounds(listings: DataFrame, numbered: DataFrame | None) -> DataFrame:
    """Round numbers for the passes that ``numbered`` lacks. They follow each collector's
    highest number so far, so a pass that lands late changes no number given earlier."""
    if numbered is None:
        return assign_rounds(listings)
    fresh = assign_rounds(listings.join(numbered, ["collector_id", "pass_started_at"], "left_anti"))
    last = numbered.groupBy("collector_id").agg(F.max("round_id").alias("last"))
    number = F.col("round_id") + F.coalesce("last", F.lit(0))
    return fresh.join(last, "collector_id", "left").select("collector_id", "pass_started_at", number.alias("round_id"))


def with_rounds(df: DataFrame, listings: DataFrame) -> DataFrame:
    return df.join(assign_rounds(listings), ["collector_id", "pass_started_at"], "left")


def snapshot_title(item: Column) -> Column:
    """Non-empty JSON text is kept exactly; missing, null or empty becomes the default."""
    v = F.try_variant_get(item, "$.title", "variant")
    t = variant_type(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(v.isNull() | (t == "VOID"), F.lit(DEFAULT_TITLE))
        .when((t == "STRING") & (F.length(text) == 0), F.lit(DEFAULT_TITLE))
        .otherwise(text)
    )


def labeled_items(listings: DataFrame, categories: DataFrame, settings: CollectorSettings = DEFAULT_COLLECTOR) -> DataFrame:
    """Listing items (first ``limit`` per response) of known categories."""
    items = responses.listing_items(listings, settings.limit)
    return items.join(F.broadcast(categories), "rid", "inner")


def build_snapshots(
    listings: DataFrame,
    categories: DataFrame,
    settings: CollectorSettings = DEFAULT_COLLECTOR,
    stat_details: DataFrame | None = None,
    view_details: DataFrame | None = None,
) -> DataFrame:
    """Each item as a snapshot record: default title, publication time and flag, category,
    duration in seconds, repaired counters, zero engagement, collection time = fetch time.

    Also keeps ``collector_id``, ``pass_started_at``, ``category_order``, ``is_zero`` and
    the validation outcome ``reject_reason`` (computed here from the counters array, so
    the counter parsing is never copied into the validation filter)."""
    items = labeled_items(listings, categories, settings)
    counted = repair.repaired_counters(items, stat_details, view_details, settings)
    pubdate, pubdate_ok = publish_time(F.try_variant_get(F.col("item"), "$.pubdate", "variant"), F.col("fetched_at"))
    shaped = counted.select(
        "collector_id",
        "pass_started_at",
        "category_order",
        "is_zero",
        "response_id",
        "position",
        "bvid",
        snapshot_title(F.col("item")).alias("title"),
        pubdate.alias("pubdate"),
        pubdate_ok.alias("pubdate_ok"),
        "category",
        normalize_duration(F.try_variant_get(F.col("item"), "$.duration", "variant")).alias("duration"),
        "counters",
        F.lit(0).cast("bigint").alias("engagement"),
        F.col("fetched_at").alias("collect_ts"),
    )
    negative = F.exists(F.slice(F.col("counters"), 1, 4), lambda x: x < 0)
    checked = shaped.withColumn("reject_reason", _reason(F.col("bvid").isNull(), negative, ~F.col("pubdate_ok")))
    return repair.expand_counters(checked)


def _reason(missing_bvid: Column, negative: Column, bad_pubdate: Column) -> Column:
    return (
        F.when(missing_bvid, F.lit("missing_bvid"))
        .when(negative, F.lit("negative_counter"))
        .when(bad_pubdate, F.lit("bad_pubdate"))
    )


def reject_reason() -> Column:
    """First failing rule: no video id, a negative view/like/coin/favorite, or an unusable
    publication time; null when the row is accepted."""
    negative = None
    for c in ("view", "like", "coin", "favorite"):
        cond = F.col(c) < 0
        negative = cond if negative is None else negative | cond
    return _reason(F.col("bvid").isNull(), negative, ~F.col("pubdate_ok"))


def validate_snapshots(built: DataFrame) -> DataFrame:
    """Snapshot rows with ``reject_reason`` (null when accepted)."""
    if "reject_reason" in built.columns:
        return built
    return built.withColumn("reject_reason", reject_reason())


def ingest_snapshots(
    listings: DataFrame,
    categories: DataFrame,
    settings: CollectorSettings = DEFAULT_COLLECTOR,
    stat_details: DataFrame | None = None,
    view_details: DataFrame | None = None,
) -> DataFrame:
    """Accepted snapshots with round ids (``INGEST_COLUMNS`` plus ordering helpers).
    With ``drop_zero``, items still zero after every repair are dropped before validation."""
    built = build_snapshots(listings, categories, settings, stat_details, view_details)
    if settings.drop_zero:
        built = built.filter(~F.col("is_zero"))
    kept = built.filter(F.col("reject_reason").isNull())
    rounded = with_rounds(kept, listings)
    if settings.dedup:
        rounded = first_seen(rounded)
    return rounded


def first_seen(accepted_rows: DataFrame) -> DataFrame:
    """Each collector's first accepted row per video (by round, category order, position).
    A grouped ``min_by`` with partial aggregation, so a video listed everywhere stays cheap."""
    order = F.struct("round_id", "category_order", "position")
    firsts = accepted_rows.groupBy("collector_id", "bvid").agg(F.min_by(F.struct("response_id", "position"), order).alias("k"))
    keys = firsts.select("collector_id", "bvid", F.col("k.response_id").alias("response_id"), F.col("k.position").alias("position"))
    return accepted_rows.join(keys, ["collector_id", "bvid", "response_id", "position"], "left_semi")


def first_seen_videos(accepted_rows: DataFrame) -> DataFrame:
    order = F.struct("round_id", "category_order", "position")
    firsts = accepted_rows.groupBy("collector_id", "bvid").agg(
        F.min_by(F.struct("round_id", "response_id", "position"), order).alias("k")
    )
    return firsts.select("collector_id", "bvid", "k.round_id", "k.response_id", "k.position")


def round_markers(listings: DataFrame, rounds: DataFrame | None = None) -> DataFrame:
    """One end-of-round control row per collector pass, timed at the pass's last fetch
    (whole seconds, UTC text). ``rounds`` gives the passes' numbers if they are already set."""
    # Copies of a response carry the same fetch time, so the maximum needs no de-duplication.
    last = listings.groupBy("collector_id", "pass_started_at").agg(F.max("fetched_at").alias("last_fetch"))
    text = F.date_format(F.col("last_fetch"), "yyyy-MM-dd HH:mm:ss")
    rid = F.col("round_id").cast("string")
    rounds = assign_rounds(listings) if rounds is None else rounds
    return last.join(rounds, ["collector_id", "pass_started_at"], "left").select(
        "collector_id",
        "round_id",
        F.concat(F.lit(MARKER_CATEGORY + "-"), rid).alias("bvid"),
        F.concat(F.lit(MARKER_NAME + " "), rid).alias("title"),
        text.alias("pubdate"),
        F.lit(MARKER_CATEGORY).alias("category"),
        text.alias("collect_time"),
        F.lit(MARKER_NAME).alias("marker"),
    )


def zero_engagement_counts(built: DataFrame, listings: DataFrame) -> DataFrame:
    """Per collector, round and category: zero and non-zero items (before any drop or
    validation) and running totals, from each category's first counted round onward."""
    rounded = with_rounds(built, listings)
    counts = rounded.groupBy("collector_id", "round_id", "category").agg(
        F.count_if(~F.col("is_zero")).alias("nonzero"), F.count_if(F.col("is_zero")).alias("zero")
    )
    first = counts.groupBy("collector_id", "category").agg(F.min("round_id").alias("first_round"))
    rounds = assign_rounds(listings).select("collector_id", "round_id")
    grid = rounds.join(first, "collector_id").filter(F.col("round_id") >= F.col("first_round")).drop("first_round")
    dense = grid.join(counts, ["collector_id", "round_id", "category"], "left").fillna(0, ["nonzero", "zero"])
    w = Window.partitionBy("collector_id", "category").orderBy("round_id").rowsBetween(Window.unboundedPreceding, 0)
    out = dense.withColumn("cum_nonzero", F.sum("nonzero").over(w)).withColumn("cum_zero", F.sum("zero").over(w))
    label = F.concat(F.col("category"), F.lit(":"), F.col("cum_nonzero").cast("string"), F.lit("/"), F.col("cum_zero").cast("string"))
    return out.withColumn("label", label).select(
        "collector_id", "round_id", "category", "nonzero", "zero", "cum_nonzero", "cum_zero", "label"
    )


def round_totals(sent: DataFrame) -> DataFrame:
    """Rows sent per collector, round and category, with the round's total on every row."""
    per_cat = sent.groupBy("collector_id", "round_id", "category").agg(F.count(F.lit(1)).alias("sent"))
    w = Window.partitionBy("collector_id", "round_id")
    return per_cat.withColumn("total_raw", F.sum("sent").over(w))


def _json_value(c: Column) -> Column:
    """A value rendered as a JSON literal (strings quoted and escaped, null as null)."""
    return F.regexp_extract(F.to_json(F.array(c)), r"(?s)^\[(.*)\]$", 1)


WIRE_ORDER = ("bvid", "title", "pubdate", "category", "duration", *COUNTERS, "engagement", "collect_time", "round_id")


def wire_text_columns(df: DataFrame) -> dict[str, Column]:
    """Text forms of the wire fields: publication wall-clock at the collector's zone, and
    collection time as UTC with microseconds (omitted when zero) and a +00:00 offset."""
    pub = F.date_format(F.from_utc_timestamp(F.col("pubdate"), WIRE_ZONE), "yyyy-MM-dd HH:mm:ss")
    whole = F.date_format(F.col("collect_ts"), "yyyy-MM-dd HH:mm:ss")
    frac = F.date_format(F.col("collect_ts"), ".SSSSSS")
    has_frac = (F.unix_micros(F.col("collect_ts")) % F.lit(1_000_000)) != 0
    collect = F.concat(whole, F.when(has_frac, frac).otherwise(F.lit("")), F.lit("+00:00"))
    return {"pubdate": pub, "collect_time": collect}


def encode_value(df: DataFrame) -> Column:
    """One JSON object per row, members in wire order, ``", "`` and ``": "`` separators,
    non-ASCII characters written as themselves."""
    texts = wire_text_columns(df)
    parts = []
    for i, name in enumerate(WIRE_ORDER):
        col = texts.get(name, F.col(name))
        rendered = _json_value(col) if name in ("bvid", "title", "pubdate", "category", "collect_time") else F.coalesce(
            col.cast("string"), F.lit("null")
        )
        parts.append(F.lit(("{" if i == 0 else ", ") + f'"{name}": '))
        parts.append(rendered)
    parts.append(F.lit("}"))
    return F.concat(*parts)


def encode_messages(ingested: DataFrame) -> DataFrame:
    return ingested.select("response_id", "position", encode_value(ingested).alias("value"))


def encode_marker_value() -> Column:
    """A round marker as its wire message: the snapshot members with zero counters and
    ``duration``, the marker's own text times, then ``marker``."""
    parts = []
    for i, name in enumerate((*WIRE_ORDER, "marker")):
        if name in ("bvid", "title", "pubdate", "category", "collect_time", "marker"):
            rendered = _json_value(F.col(name))
        elif name == "round_id":
            rendered = F.col("round_id").cast("string")
        else:
            rendered = F.lit("0")
        parts.append(F.lit(("{" if i == 0 else ", ") + f'"{name}": '))
        parts.append(rendered)
    parts.append(F.lit("}"))
    return F.concat(*parts)


def snapshot_messages(ingested: DataFrame) -> DataFrame:
    """Accepted snapshots as encoded messages, with what their order depends on."""
    return ingested.select(
        "collector_id",
        "round_id",
        "bvid",
        "category",
        F.lit(False).alias("is_marker"),
        "category_order",
        "response_id",
        "position",
        encode_value(ingested).alias("value"),
    )


def marker_messages(markers: DataFrame) -> DataFrame:
    """Round markers as encoded messages, in the columns of :func:`snapshot_messages`."""
    return markers.select(
        "collector_id",
        "round_id",
        "bvid",
        "category",
        F.lit(True).alias("is_marker"),
        F.lit(None).cast("int").alias("category_order"),
        F.lit(None).cast("bigint").alias("response_id"),
        F.lit(None).cast("int").alias("position"),
        encode_marker_value().alias("value"),
    )


def in_sequence(rows: DataFrame) -> DataFrame:
    """Messages with ``seq``, their place among those of their collector: rounds ascending;
    in a round, snapshots by category order then position, and the marker last.

    ``seq`` = rows in the collector's earlier rounds + position within the round, so the
    only ordered windows are per round (bounded by a round's size) and over the small
    per-round count table.
    """
    within = Window.partitionBy("collector_id", "round_id").orderBy("is_marker", "category_order", "position", "response_id")
    sized = rows.groupBy("collector_id", "round_id").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("collector_id").orderBy("round_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sized.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    numbered = rows.withColumn("idx", F.row_number().over(within)).join(offsets, ["collector_id", "round_id"])
    return numbered.withColumn("seq", (F.col("base") + F.col("idx")).cast("bigint")).drop("base", "idx")


def message_log(ingested: DataFrame, markers: DataFrame) -> DataFrame:
    """Snapshots and markers of each collector as one sequence of messages."""
    rows = in_sequence(snapshot_messages(ingested).unionByName(marker_messages(markers)))
    return rows.select("collector_id", "seq", "round_id", "bvid", "category", "is_marker", "value")


def listing_response_health(listings: DataFrame, limit: int = 60) -> DataFrame:
    """Per collector pass: responses landed, succeeded and failed, items held by the
    successful ones, and items beyond the listing limit. Sizes come from array lengths,
    so no item is exploded."""
    parsed = responses.with_document(listings, F.col("body")).withColumn("ok", responses.succeeded(F.col("doc")))
    hot = F.col("mode") == F.lit("hot")
    arr = F.when(hot, F.try_variant_get(F.col("doc"), "$.data", "array<variant>")).otherwise(
        F.try_variant_get(F.col("doc"), "$.data.archives", "array<variant>")
    )
    n = F.when(F.col("ok"), F.coalesce(F.size(arr), F.lit(0))).otherwise(F.lit(0))
    n = F.greatest(n, F.lit(0))
    # Each response is reduced to a few small facts before copies are removed, so bodies
    # are never shuffled.
    per = parsed.select("response_id", "collector_id", "pass_started_at", "ok", n.alias("n")).dropDuplicates(["response_id"])
    agg = per.groupBy("collector_id", "pass_started_at").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("ok")).alias("ok"),
        F.sum("n").alias("items"),
        F.sum(F.greatest(F.col("n") - F.lit(limit), F.lit(0))).alias("over_limit"),
    )
    return agg.withColumn("failed", F.col("responses") - F.col("ok")).select(
        "collector_id", "pass_started_at", "responses", "ok", "failed", "items", "over_limit"
    )

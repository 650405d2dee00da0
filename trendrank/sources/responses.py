"""Landed listing and detail responses: strict parsing, success checks and item unpacking.

Bodies are parsed once into ``VARIANT`` so later steps can tell numbers from text,
integers from fractions, and missing members from JSON nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.config import COUNTERS
from trendrank.functions.counters import detail_counter, variant_type

RESPONSE_COLUMNS = ("response_id", "collector_id", "pass_started_at", "rid", "mode", "fetched_at")


def with_document(df: DataFrame, text: Column, name: str = "doc", kind: str = "variant") -> DataFrame:
    """Add ``name``: the text as a value of type ``kind`` when it is exactly one strict JSON
    value (no NaN, nothing after it), else null.

    The parse sits behind a one-element ``explode``: Spark copies an ordinary column's
    expression into every later filter and use of it, and would parse the text for each.
    """
    return with_single(df, json_values(text, kind), name)


def json_values(text: Column, kind: str) -> Column:
    """The JSON values that a text lists, parted by commas; null where it is not strict JSON."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.try_variant_get(wrapped, "$", f"array<{kind}>")


def with_single(df: DataFrame, values: Column, name: str) -> DataFrame:
    """Add ``name``: the element of a one-element array, else null; ``values`` is computed once."""
    single = F.when(F.size("_values") == 1, F.col("_values")[0])
    return df.select("*", F.explode(F.array(values)).alias("_values")).select(*df.columns, single.alias(name))


def succeeded(doc: Column) -> Column:
    """The document is an object whose ``code`` is the number 0 (0.0 counts, "0" does not)."""
    code = F.try_variant_get(doc, "$.code", "variant")
    t = variant_type(code)
    is_num = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.coalesce(is_num & (F.try_variant_get(code, "$", "double") == F.lit(0.0)), F.lit(False))


def parsed_responses(listings: DataFrame) -> DataFrame:
    """Distinct landed responses (copies share ``response_id``) with ``doc`` and ``ok``."""
    parsed = with_document(listings.dropDuplicates(["response_id"]), F.col("body"))
    return parsed.withColumn("ok", succeeded(F.col("doc"))).drop("body")


def successful_responses(listings: DataFrame) -> DataFrame:
    return parsed_responses(listings).filter(F.col("ok")).select(*RESPONSE_COLUMNS)


def _items(ok: DataFrame, hot: bool = True, newest: bool = True) -> DataFrame:
    """One row per element of each response's list: ``data`` of a hot list, ``data.archives``
    of any other. The mode picks the list in one expression, so a body is parsed once."""
    is_hot = F.col("mode") == F.lit("hot")
    items = F.when(is_hot & F.lit(hot), F.try_variant_get(F.col("doc"), "$.data", "array<variant>")).when(
        ~is_hot & F.lit(newest), F.try_variant_get(F.col("doc"), "$.data.archives", "array<variant>")
    )
    return ok.select(*RESPONSE_COLUMNS, F.posexplode(items).alias("position", "item"))


def string_member(item: Column, name: str) -> Column:
    """An object member that is JSON text, else null."""
    v = F.try_variant_get(item, f"$.{name}", "variant")
    return F.when(variant_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def all_items(listings: DataFrame) -> DataFrame:
    """One row per element of every successful listing, hot (``data``) or newest
    (``data.archives``), position from 0, no limit; ``item`` stays a variant."""
    ok = parsed_responses(listings).filter(F.col("ok"))
    return _items(ok).withColumn("bvid", string_member(F.col("item"), "bvid"))


def ranked_items(listings: DataFrame) -> DataFrame:
    """Items of successful hot lists with their response's collector, category and time."""
    ok = parsed_responses(listings).filter(F.col("ok"))
    return _items(ok, newest=False).select(
        "response_id", "collector_id", "rid", "fetched_at", "position", string_member(F.col("item"), "bvid").alias("bvid")
    )


def ranking_items(listings: DataFrame) -> DataFrame:
    return ranked_items(listings).select("response_id", "rid", "position", "bvid")


def newest_items(listings: DataFrame) -> DataFrame:
    ok = parsed_responses(listings).filter(F.col("ok"))
    return _items(ok, hot=False).select(
        "response_id", "rid", "position", string_member(F.col("item"), "bvid").alias("bvid")
    )


def listing_items(listings: DataFrame, limit: int = 60) -> DataFrame:
    """Items of successful listings at positions below ``limit``, cut before any repair."""
    return all_items(listings).filter(F.col("position") < limit)


DETAIL_COLUMNS = ("response_id", "collector_id", "pass_started_at", "bvid", "fetched_at", "non_empty", *COUNTERS)


def _non_empty_object(v: Column) -> Column:
    t = variant_type(v)
    return F.coalesce(t.startswith("OBJECT<") & (t != F.lit("OBJECT<>")), F.lit(False))


def details(responses: DataFrame, kind: str) -> DataFrame:
    """Successful detail responses of one ``kind``: ``stat`` counters sit in ``data``,
    ``view`` counters in ``data.stat``. Counters are JSON numbers (truncated) or booleans;
    anything else is null. ``non_empty`` says the counter object has members."""
    path = "$.data" if kind == "stat" else "$.data.stat"
    kept = with_document(responses.filter(F.col("kind") == F.lit(kind)), F.col("body")).filter(succeeded(F.col("doc")))
    holder = F.try_variant_get(F.col("doc"), path, "variant")
    is_obj = _non_empty_object(holder)
    return kept.select(
        "response_id",
        "collector_id",
        "pass_started_at",
        "bvid",
        "fetched_at",
        is_obj.alias("non_empty"),
        *[F.when(is_obj, detail_counter(F.try_variant_get(holder, f"$.{c}", "variant"))).cast("bigint").alias(c) for c in COUNTERS],
    )


def stat_details(detail_responses: DataFrame) -> DataFrame:
    return details(detail_responses, "stat")


def view_details(detail_responses: DataFrame) -> DataFrame:
    return details(detail_responses, "view")

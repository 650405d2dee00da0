"""Decoding the landed message topic into typed wire records.

Every function takes the raw topic DataFrame (``key, value, topic, partition, offset,
timestamp, timestampType``), batch or streaming, and returns column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendrank.config import COUNTERS, MARKER_CATEGORY
from trendrank.functions.counters import WHOLE_NUMBERS, variant_type
from trendrank.functions.times import parse_collect_time
from trendrank.sources.responses import json_values, with_single

TEXT_FIELDS = ("bvid", "title", "pubdate", "category", "collect_time", "marker")

# The sixteen wire-message fields in wire order; integers are 64-bit.
WIRE_FIELDS = (
    ("bvid", T.StringType()),
    ("title", T.StringType()),
    ("pubdate", T.StringType()),
    ("category", T.StringType()),
    ("duration", T.LongType()),
    *((c, T.LongType()) for c in COUNTERS),
    ("engagement", T.LongType()),
    ("collect_time", T.StringType()),
    ("round_id", T.LongType()),
    ("marker", T.StringType()),
)
WIRE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in WIRE_FIELDS])
WIRE_COLUMNS = tuple(n for n, _ in WIRE_FIELDS)

RECORD_KEY = ("topic", "partition", "offset")
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def value_text(value: Column) -> Column:
    return value.cast("string")


def has_value(value: Column) -> Column:
    return value.isNotNull() & (F.length(value) > 0)


# A message as it is parsed: numbers stay variants, which still tell 7 from "7" and 7.5.
_DOCUMENT = ",".join(f"`{n}`:{'string' if isinstance(t, T.StringType) else 'variant'}" for n, t in WIRE_FIELDS)


def wire_field(member: Column, kind: T.DataType) -> Column:
    """One member of a parsed message. Integers must be whole JSON numbers that fit 64 bits;
    text members keep numbers as their JSON text."""
    if isinstance(kind, T.StringType):
        return member
    return F.when(variant_type(member).isin(*WHOLE_NUMBERS), F.try_variant_get(member, "$", "bigint"))


# Text members that may have been other JSON than a string: lists, objects, and numbers
# that have more than one way to be written.
_NOT_PLAIN = r"(?s)^([\[{].*[\]}]|-?[0-9]+[.eE][0-9.eE+-]*|-?[0-9]{18,})$"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_wire(df: DataFrame) -> DataFrame:
    """Add ``_wire`` (the parsed struct, members matched case-sensitively) and ``decoded``
    (value is UTF-8 holding one JSON object).

    Each message is read straight into the wire types, which is several times faster than
    through variants. Only where that reports a fault, or a text member may not be a JSON
    string, is the message parsed into variants, which tell 7 from "7" and 7.5."""
    text = value_text(F.col("value"))
    text = F.when(has_value(F.col("value")) & F.is_valid_utf8(text), text)
    fault = df.sparkSession.conf.get("spark.sql.columnNameOfCorruptRecord")
    fields = T.StructType([T.StructField("values", T.ArrayType(WIRE_SCHEMA)), T.StructField(fault, T.StringType())])
    typed = F.from_json(F.concat(F.lit('{"values":['), text, F.lit("]}")), fields, _STRICT)
    read = df.select("*", F.explode(F.array(typed)).alias("_typed"))

    values = F.col("_typed")["values"]
    unsure = F.col("_typed")[fault].isNotNull()
    for name in TEXT_FIELDS:
        unsure = unsure | F.coalesce(F.get(values, 0)[name].rlike(_NOT_PLAIN), F.lit(False))
    careful = F.transform(
        json_values(text, f"struct<{_DOCUMENT}>"),
        lambda d: F.when(d.isNotNull(), F.struct(*[wire_field(d[n], t).alias(n) for n, t in WIRE_FIELDS])),
    )
    parsed = with_single(read, F.when(unsure, careful).otherwise(values), "_wire")
    return parsed.select(*df.columns, "_wire", F.col("_wire").isNotNull().alias("decoded"))


def decode(df: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Decoded records only: ``keep`` columns of the topic row plus the sixteen wire fields."""
    parsed = parse_wire(df).filter(F.col("decoded"))
    return parsed.select(*keep, *[F.col("_wire").getField(n).alias(n) for n in WIRE_COLUMNS])


def distinct_records(df: DataFrame) -> DataFrame:
    """Rows sharing (topic, partition, offset) are copies of one record; keep one."""
    return df.dropDuplicates(list(RECORD_KEY))


def decode_messages(raw: DataFrame) -> DataFrame:
    """Every distinct topic record that decodes, markers included, with its position."""
    decoded = decode(raw, keep=("topic", "partition", "offset", "timestamp"))
    return distinct_records(decoded).drop("topic")


def with_collect_ts(df: DataFrame) -> DataFrame:
    """Add ``collect_ts``. The one-element ``explode`` keeps Spark from parsing the time again
    in every later filter and column that uses it."""
    return df.select("*", F.explode(F.array(parse_collect_time(F.col("collect_time")))).alias("collect_ts"))


def collection_times(raw: DataFrame) -> DataFrame:
    """Each decoded record's collection-time text and the instant it names."""
    return with_collect_ts(decode_messages(raw)).select("partition", "offset", "collect_time", "collect_ts")


def is_snapshot(category: Column, marker_category: str = MARKER_CATEGORY) -> Column:
    """A video snapshot: category present and not the marker category (exact comparison)."""
    return category.isNotNull() & (category != F.lit(marker_category))


def drop_markers(decoded: DataFrame, marker_category: str = MARKER_CATEGORY) -> DataFrame:
    return decoded.filter(is_snapshot(F.col("category"), marker_category))


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Distinct topic records that cannot be scored, with the first failing check."""
    parsed = parse_wire(raw)
    wire = F.col("_wire")
    reason = (
        F.when(~has_value(F.col("value")), F.lit("null_value"))
        .when(~F.col("decoded"), F.lit("bad_json"))
        .when(wire.getField("category").isNull(), F.lit("no_category"))
        .when(parse_collect_time(wire.getField("collect_time")).isNull(), F.lit("bad_collect_time"))
    )
    flagged = parsed.select("topic", "partition", "offset", "timestamp", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
    return distinct_records(flagged).select("partition", "offset", "timestamp", "reason")

"""Column expressions that turn loosely typed JSON values (as ``VARIANT``) into integers
and instants, following the collector's parsing rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space, Unicode-aware (includes full-width spaces and the
# information-separator controls that Python's str.strip removes).
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
# Digits, commas and dots with an optional 10^4 (万) or 10^8 (亿) suffix.
_SUFFIXED = r"^[0-9,.]+(万|亿)?$"
# A decimal literal with optional sign, fraction, exponent and single underscores between digits.
_FLOAT_LITERAL = r"^[+-]?(([0-9](_?[0-9])*)(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?$"
_FULL_WIDTH_DIGITS = "０１２３４５６７８９"
_ASCII_DIGITS = "0123456789"
_INT_PART = r"(?U)^\s*[+-]?[0-9]+\s*$"
WHOLE_NUMBERS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def variant_type(v: Column) -> Column:
    """Type name of a variant value ('BIGINT', 'STRING', 'DECIMAL(3,1)', 'OBJECT<...>', ...)."""
    return F.schema_of_variant(v)


def is_number(t: Column) -> Column:
    return t.isin(*WHOLE_NUMBERS) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def truncate_number(v: Column) -> Column:
    """A JSON number truncated toward zero (null when it does not fit 64 bits)."""
    return F.try_variant_get(v, "$", "bigint")


def _finite_long(d: Column) -> Column:
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d.try_cast("bigint"))


def normalize_many(values: Column, parse_suffixes: bool = True) -> Column:
    """``array<variant>`` -> ``array<bigint>``: every JSON value becomes an integer counter.

    Numbers truncate toward zero; booleans are 1/0; null, missing, arrays and objects are
    0. Text is trimmed; if it is only digits, commas and dots with an optional 万 (10^4) or
    亿 (10^8) suffix, commas are dropped and it is read as a double, scaled and truncated;
    otherwise commas are dropped, white space left at either end is ignored, and it is
    read as an integer or a double (exponent and underscore grouping allowed) and
    truncated. Unreadable, infinite or NaN text is 0.

    Values are told apart by their type first, so the text rules only run for JSON text. They
    are chained ``transform`` stages, so each intermediate (trimmed text, suffix unit, cleaned
    digits) is computed once and the plan holds one copy of the parser however many values
    an item has.
    """

    def split(s: Column) -> Column:
        return F.struct(
            (s.rlike(_SUFFIXED) if parse_suffixes else F.lit(False)).alias("suffixed"),
            F.when(s.endswith("万"), F.lit(10_000.0)).when(s.endswith("亿"), F.lit(100_000_000.0)).otherwise(F.lit(1.0)).alias("unit"),
            F.regexp_replace(F.regexp_replace(s, "[万亿]$", ""), ",", "").alias("body"),
            F.translate(F.regexp_replace(F.regexp_replace(s, ",", ""), _EDGE_SPACE, ""), _FULL_WIDTH_DIGITS, _ASCII_DIGITS).alias("plain"),
        )

    def read(x: Column) -> Column:
        suffixed = F.when(x["body"] == "", F.lit(0)).otherwise(_finite_long(x["body"].try_cast("double") * x["unit"]))
        generic = F.when(x["plain"].rlike("^[0-9]+$"), x["plain"].try_cast("bigint")).when(
            x["plain"].rlike(_FLOAT_LITERAL), _finite_long(F.regexp_replace(x["plain"], "_", "").try_cast("double"))
        )
        return F.when(x["suffixed"], suffixed).otherwise(generic)

    def value(x: Column) -> Column:
        v, t = x["v"], x["t"]
        trimmed = F.regexp_replace(F.try_variant_get(v, "$", "string"), _EDGE_SPACE, "")
        number = (
            F.when(is_number(t), truncate_number(v))
            .when(t == "STRING", F.transform(F.transform(F.array(trimmed), split), read)[0])
            .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("bigint"))
        )
        return F.coalesce(number, F.lit(0)).cast("bigint")

    return F.transform(F.transform(values, lambda v: F.struct(v.alias("v"), variant_type(v).alias("t"))), value)


def normalize_counter(v: Column, parse_suffixes: bool = True) -> Column:
    """One JSON value -> integer counter (see :func:`normalize_many`)."""
    return normalize_many(F.array(v), parse_suffixes)[0]


def detail_counter(v: Column) -> Column:
    """A detail response counter: JSON numbers truncate, booleans are 1/0, anything else null."""
    t = variant_type(v)
    return (
        F.when(t == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1)).otherwise(F.lit(0)))
        .when(is_number(t), truncate_number(v))
        .cast("bigint")
    )


def _int_part(p: Column) -> Column:
    return F.when(p.rlike(_INT_PART), F.regexp_replace(p, r"(?U)\s", "").try_cast("bigint"))


def normalize_duration(v: Column) -> Column:
    """Duration -> seconds: a JSON integer as is; text as ``S``, ``M:S`` or ``H:M:S`` with
    integer parts (not range-checked); anything else, fractions included, is 0."""
    t = variant_type(v)
    s = F.try_variant_get(v, "$", "string")
    parts = F.split(s, ":", -1)
    n = F.size(parts)
    p0, p1, p2 = (_int_part(F.get(parts, i)) for i in range(3))
    text_seconds = (
        F.when(n == 1, _int_part(s))
        .when(n == 2, p0 * 60 + p1)
        .when(n == 3, p0 * 3600 + p1 * 60 + p2)
    )
    return F.coalesce(
        F.when(t.isin(*WHOLE_NUMBERS), F.try_variant_get(v, "$", "bigint")).when(t == "STRING", text_seconds),
        F.lit(0),
    ).cast("bigint")


# Epoch seconds beyond these bounds cannot be shown as a calendar instant.
_EPOCH_MIN = -62_135_596_800
_EPOCH_MAX = 253_402_300_799


def publish_time(v: Column, fetched_at: Column) -> tuple[Column, Column]:
    """(pubdate, pubdate_ok): a JSON number is epoch seconds; a missing member means the
    response's fetch time; null, text or any other type is unusable."""
    t = variant_type(v)
    secs = F.try_variant_get(v, "$", "decimal(38,6)")
    in_range = (secs >= F.lit(_EPOCH_MIN)) & (secs <= F.lit(_EPOCH_MAX))
    from_number = F.when(in_range, F.timestamp_micros((secs * F.lit(1_000_000)).cast("bigint")))
    pubdate = F.when(v.isNull(), fetched_at).when(is_number(t), from_number)
    ok = F.when(v.isNull(), F.lit(True)).otherwise(is_number(t) & F.coalesce(in_range, F.lit(False)))
    return pubdate, ok

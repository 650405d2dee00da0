"""Column expressions for instants: parsing collection times, UTC calendar parts, ages and decay."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted collection-time text: date, a space or T, time with an optional 1-6 digit
# fraction, and an optional zone offset or Z.
COLLECT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def parse_collect_time(text: Column) -> Column:
    """Collection-time text -> instant; text without an offset is UTC, anything else null."""
    has_zone = text.rlike(r"(Z|[+-]\d{2}:\d{2})$")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(COLLECT_TIME_PATTERN), zoned.try_cast("timestamp"))


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant cut to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def floor_to(ts: Column, seconds: int) -> Column:
    """The instant cut to a whole multiple of ``seconds`` since the epoch."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours, from a microsecond difference."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def decay_factor(hours: Column, base: float, rate: float) -> Column:
    """``base ** (-rate * hours)``; above 1 for negative ages."""
    return F.pow(F.lit(base), -F.lit(rate) * hours)

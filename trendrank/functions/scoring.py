"""Column expressions for weighting counter gains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendrank.config import COUNTERS


def delta_col(counter: str) -> str:
    return f"{counter}_delta"


DELTA_COLUMNS = tuple(delta_col(c) for c in COUNTERS)


def weighted_sum(weights: dict, suffix: str = "_delta") -> Column:
    """Exact decimal sum of weight x gain (nulls as 0), returned as a double."""
    total = None
    for counter in COUNTERS:
        term = F.lit(weights[counter]) * F.coalesce(F.col(counter + suffix), F.lit(0)).cast("decimal(20,0)")
        total = term if total is None else total + term
    return total.cast("double")


def raw_delta_sum() -> Column:
    """Sum of the seven unweighted gains of a row (nulls as 0)."""
    total = None
    for name in DELTA_COLUMNS:
        term = F.coalesce(F.col(name), F.lit(0))
        total = term if total is None else total + term
    return total

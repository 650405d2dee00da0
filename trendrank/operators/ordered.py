"""Per-key ordered scans (previous row, carried-forward values) that stay balanced under skew.

A plain ``lag(...).over(Window.partitionBy(key).orderBy(...))`` sends every row of a key
to one task. One video can hold a third of all snapshots, so keys with more than
``SkewSettings.hot_rows`` rows are cut into time slices of about ``slice_rows`` rows:

1. An exact per-key count (a partial aggregate, so itself skew-proof) finds the hot keys.
   At most ``max_hot_keys`` of them are kept, which bounds the broadcast hot-key list.
2. Each row gets ``_slice``: 0 for ordinary keys, a time bucket for hot keys. Buckets are
   monotone in the first ordering column, so (slice, order) sorts like (order).
3. The window runs over ``(key, slice)``. Only the first row of a slice lacks its
   predecessor; it is taken from the last row of the previous non-empty slice, found on
   a small per-slice table with one row per slice.

The input is written once to the shared checkpoint folder first (when the session has
one), so the key statistics, the scan and the slice tails read it rather than
recomputing the input (for the topic, decoding every message again).

Results equal the unsplit window exactly; splitting changes only the work per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendrank.config import DEFAULT_SKEW, SkewSettings
from trendrank.session import materialize

KEY = "_key"
SLICE = "_slice"
SLICES = "_slices"


def null_safe_key(*cols: Column) -> Column:
    """One non-null string per distinct combination of key values, nulls included."""
    parts = []
    for c in cols:
        parts.append(F.when(c.isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), c.cast("string"))))
    return parts[0] if len(parts) == 1 else F.to_json(F.array(*parts))


def _stage(df: DataFrame, stage: bool, skew: SkewSettings) -> tuple[DataFrame, bool]:
    """Store the input (when asked and possible) and say whether it may hold a hot key.

    A freshly stored parquet table's row count comes from file footers; when the whole
    input has at most ``hot_rows`` rows no key can exceed it, so the hot-key statistics
    and slice tails are skipped with the same result."""
    if not stage:
        return df, True
    stored = materialize(df)
    if stored is df:
        return df, True
    return stored, stored.count() > skew.hot_rows


def _unsliced(df: DataFrame, key: Column) -> DataFrame:
    return df.withColumn(KEY, key).withColumn(SLICE, F.lit(0).cast("long")).withColumn(SLICES, F.lit(None).cast("long"))


def add_slices(df: DataFrame, key: Column, time_col: str, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Add ``_key`` and ``_slice`` (and ``_slices``, null for keys that are not split)."""
    keyed = df.withColumn(KEY, key)
    us = F.unix_micros(F.col(time_col))
    stats = (
        keyed.groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(us).alias("_lo"), F.max(us).alias("_hi"))
        .filter(F.col("_n") > F.lit(skew.hot_rows))
        .orderBy(F.col("_n").desc(), F.col(KEY))
        .limit(skew.max_hot_keys)
        .select(
            KEY,
            F.ceil(F.col("_n") / F.lit(skew.slice_rows)).cast("long").alias(SLICES),
            "_lo",
            "_hi",
        )
    )
    # The hot-key list has at most max_hot_keys rows by construction.
    joined = keyed.join(F.broadcast(stats), KEY, "left")
    width = (F.col("_hi") - F.col("_lo") + F.lit(1)).cast("double") / F.col(SLICES).cast("double")
    # A row without a time sorts first, so it belongs to the first slice.
    bucket = F.floor((us - F.col("_lo")).cast("double") / width)
    bucket = F.when(us.isNotNull(), F.least(bucket, F.col(SLICES) - F.lit(1)))
    return joined.withColumn(
        SLICE, F.when(F.col(SLICES).isNull(), F.lit(0)).otherwise(F.coalesce(bucket, F.lit(0))).cast("long")
    ).drop("_lo", "_hi")


def with_previous(
    df: DataFrame,
    key: Column,
    order: list[str],
    values: list[str],
    *,
    prefix: str = "prev_",
    drop_copies: bool = False,
    skew: SkewSettings = DEFAULT_SKEW,
    stage: bool = True,
) -> DataFrame:
    """Add ``prev_<v>`` for each value column: the value on the key's previous row in
    ``order``, and ``has_prev``. ``order[0]`` must be a timestamp.

    With ``drop_copies``, rows whose whole ordering tuple equals the previous row's are
    copies of it and are removed; copies carry equal values, so the survivors' previous
    values are unaffected. ``stage=False`` skips writing the input first (for inputs that
    are already stored rows).
    """
    source, may_be_hot = _stage(df, stage, skew)
    sliced = add_slices(source, key, order[0], skew) if may_be_hot else _unsliced(source, key)
    w = Window.partitionBy(KEY, SLICE).orderBy(*[F.col(c) for c in order])
    carried = F.struct(*[F.col(v).alias(v) for v in values])
    ordkey = F.struct(*[F.col(c).alias(c) for c in order])
    scanned = sliced.withColumn("_prev", F.lag(carried).over(w))
    if drop_copies:
        scanned = scanned.withColumn("_prev_ord", F.lag(ordkey).over(w)).filter(
            ~F.coalesce(F.col("_prev_ord").eqNullSafe(ordkey), F.lit(False))
        ).drop("_prev_ord")

    # Last row of every slice of a split key (a partial aggregate over the hot keys' rows
    # only, so each task ships one row per slice), then the previous slice's last row.
    tails = (
        sliced.filter(F.col(SLICES).isNotNull())
        .groupBy(KEY, SLICE)
        .agg(F.max_by(carried, ordkey).alias("_tail"))
        .withColumn("_tail_prev", F.lag("_tail").over(Window.partitionBy(KEY).orderBy(SLICE)))
        .select(KEY, SLICE, "_tail_prev")
    )
    out = scanned.join(tails, [KEY, SLICE], "left") if may_be_hot else scanned.withColumn("_tail_prev", F.lit(None))
    prev = F.coalesce(F.col("_prev"), F.col("_tail_prev"))
    out = out.withColumn("has_prev", prev.isNotNull())
    out = out.select("*", *[prev.getField(v).alias(prefix + v) for v in values])
    return out.drop("_prev", "_tail_prev", KEY, SLICE, SLICES)


def with_carried(
    df: DataFrame,
    key: Column,
    order: list[str],
    value: str,
    out_col: str,
    *,
    skew: SkewSettings = DEFAULT_SKEW,
) -> DataFrame:
    """Add ``out_col``: the last non-null ``value`` at or before each row in the key's
    order (a forward fill), carried across time slices of split keys."""
    source, may_be_hot = _stage(df, True, skew)
    sliced = add_slices(source, key, order[0], skew) if may_be_hot else _unsliced(source, key)
    w = Window.partitionBy(KEY, SLICE).orderBy(*[F.col(c) for c in order])
    filled = sliced.withColumn(
        "_fill", F.last(F.col(value), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    tails = (
        sliced.filter(F.col(SLICES).isNotNull())
        .groupBy(KEY, SLICE)
        .agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*[F.col(c) for c in order]))).alias("_last"))
        .withColumn(
            "_carry",
            F.last(F.col("_last"), ignorenulls=True).over(
                Window.partitionBy(KEY).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(KEY, SLICE, "_carry")
    )
    out = filled.join(tails, [KEY, SLICE], "left") if may_be_hot else filled.withColumn("_carry", F.lit(None))
    return out.withColumn(out_col, F.coalesce(F.col("_fill"), F.col("_carry"))).drop(
        "_fill", "_carry", KEY, SLICE, SLICES
    )

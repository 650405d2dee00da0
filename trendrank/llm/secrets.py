"""Credentials in texts, told apart from copied examples by who owns them.

Candidates are found by pattern. A candidate's value is then counted over the whole corpus:
one that many owners share is an example that gets copied around, one that stays with a
single owner looks like a live credential.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.llm.storage import checkpoint


@dataclass(frozen=True)
class Kind:
    """A kind of credential: its pattern, the group that holds the value, the value's least
    length, and whether it is reported whoever owns it."""

    name: str
    pattern: str
    group: int
    least: int
    always: bool = True


KINDS = (
    Kind("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 20),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+", 0, 24),
    # Tokens with a provider's prefix count only where they look live.
    Kind("bearer", r"\b(?:gh[pousr]_|sk_live_|xox[abprs]-|glpat-)[A-Za-z0-9_-]{16,}+", 0, 20, always=False),
)

# Values seen with at least so many owners are examples.
EXAMPLE_OWNERS = 3


# Running totals are taken over so many numbers at a time. Spark copies an array to add to
# it, so in one go they would take time with the square of their number.
TOTALS = 300


def totals_before(numbers: Column) -> Column:
    """For each element of an array of ints, the sum of those before it."""

    def one_go(array: Column) -> Column:
        start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("before"))
        step = lambda s, x: F.struct((s["sum"] + x).alias("sum"), F.concat(s["before"], F.array(s["sum"])).alias("before"))
        return F.aggregate(array, start, step, lambda s: s["before"])

    def all_of(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array), F.lit(TOTALS))
        return F.transform(starts, lambda i: F.slice(array, i, TOTALS))

    def joined(parts: Column) -> Column:
        sums = F.transform(parts, lambda p: F.aggregate(p, F.lit(0), lambda s, x: s + x))
        return F.flatten(F.zip_with(F.transform(parts, one_go), one_go(sums), lambda p, base: F.transform(p, lambda x: x + base)))

    return bound(numbers, lambda array: bound(all_of(array), joined))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def found(text: Column, kind: Kind) -> Column:
    """All matches of one kind as an array of ``(kind, start, end, value)``, positions in
    code points. The text between matches, from ``split``, gives their positions."""
    whole = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else whole
    gaps = F.transform(F.split(text, kind.pattern, -1), F.char_length)
    lengths = F.transform(whole, F.char_length)
    # After the last match comes one more gap.
    pieces = F.arrays_zip(gaps.alias("gap"), lengths.alias("length"), values.alias("value"))

    def spans(pieces: Column) -> Column:
        before = totals_before(F.transform(pieces, lambda p: p["gap"] + F.coalesce(p["length"], F.lit(0))))
        placed = F.zip_with(pieces, before, lambda p, at: F.struct(
            F.lit(kind.name).alias("kind"), (at + p["gap"]).alias("start"), (at + p["gap"] + p["length"]).alias("end"), p["value"].alias("value")
        ))
        return F.filter(placed, lambda s: F.char_length(s["value"]) >= kind.least)

    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return F.when(text.rlike(kind.pattern), bound(pieces, spans)).otherwise(none)


def find_secrets(docs: DataFrame, repository: str, owner: str, text: str = "text", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """``docs`` without its text, but with ``secrets``: per text an array of ``(kind, start,
    end, owners, repositories, live)`` in order of start, then kind. ``live`` says that fewer
    than ``example_owners`` owners have the value. Null texts hold none; a null owner or
    repository is not counted. Every row stays, repeated ones too. A column ``secrets`` that
    ``docs`` has already is replaced."""
    content = F.coalesce(F.col(text), F.lit(""))
    spans = F.concat(*[found(content, k) for k in KINDS])
    rows = checkpoint(docs.withColumn("_spans", spans).drop(text).withColumn("_row", F.monotonically_increasing_id()))
    each = rows.where(F.size("_spans") > 0).select(
        "_row", F.col(repository).alias("repository"), F.col(owner).alias("owner"), F.explode("_spans").alias("s")
    )
    each = each.withColumn("value", F.sha2("s.value", 256))
    # Distinct pairs first: a value copied a million times becomes one row per owner.
    per_owner = each.groupBy("value", "owner", "repository").agg(F.lit(1).alias("n")).groupBy("value", "owner").agg(
        F.count("repository").alias("repositories")
    )
    owners = per_owner.groupBy("value").agg(
        F.count("owner").alias("owners"), F.sum("repositories").alias("repositories")
    )
    always = [k.name for k in KINDS if k.always]
    judged = each.join(owners, "value").withColumn("live", F.col("owners") < example_owners)
    judged = judged.where(F.col("s.kind").isin(always) | F.col("live"))
    order = F.array_position(F.array(*[F.lit(k.name) for k in KINDS]), F.col("s.kind"))
    span = F.struct("s.start", order.alias("nth"), "s.end", "s.kind", "owners", "repositories", "live")
    spans = judged.groupBy("_row").agg(F.sort_array(F.collect_list(span)).alias("secrets"))
    none = F.array().cast(spans.schema["secrets"].dataType)
    joined = rows.drop("_spans", "secrets").join(spans, "_row", "left").drop("_row")
    return joined.withColumn("secrets", F.coalesce("secrets", none))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(names: list[str]) -> Column:
    return F.filter("secrets", lambda s: s["kind"].isin(names))


def secrets_in_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scans the whole text of every row of ``documents``. A document is a repository, its
    source the owner."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    rows = find_secrets(docs, "doc_id", "source")
    base = [k.name for k in KINDS if k.always]
    return rows.select(
        "doc_id",
        *[F.size(of_kinds([k])).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(listed(of_kinds(base)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )

"""Rearranges texts so that a model learns to fill in their middle.

A text is cut into a prefix, a middle and a suffix at unit boundaries, and the middle moves
to the end behind markers. Batches are worked on as whole Arrow arrays: texts are split into
lists of units, the lists are flattened, each unit gets its place in its text, and the units
of each part are joined again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Shares of texts that stay as they are, and of the others that start with their suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SEED = 1

# A unit is a run of ASCII letters or any other character. Texts are valid UTF-8, in which
# the byte FF never occurs, so it can mark where units end.
UNIT = "([A-Za-z]+|[^A-Za-z])"
UNIT_END = b"\xff"
PORTION_BYTES = 4_000_000

RESULT = "struct<n:long,form:string,prefix_chars:long,middle_chars:long,output:string>"


def modulo(a: pa.Array, b: pa.Array) -> pa.Array:
    return pc.subtract(a, pc.multiply(pc.divide(a, b), b))


def rearranged(texts: pa.Array, h1: pa.Array, h2: pa.Array, h3: pa.Array, h4: pa.Array) -> pa.StructArray:
    """One portion of texts, none null, with four random numbers each: two cut points, and
    whether and how to rearrange."""
    marked = pc.replace_substring_regex(texts.cast(pa.large_string()), pattern=UNIT, replacement=rb"\1" + UNIT_END)
    units = pc.split_pattern(marked.cast(pa.large_binary()), UNIT_END)
    n = pc.subtract(pc.list_value_length(units), 1).cast(pa.int64())  # The last piece follows the last end and is empty.
    cuts = [modulo(h, pc.add(n, 1)) for h in (h1, h2)]
    first, last = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)

    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    starts = units.offsets[:-1].cast(pa.int64())
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), starts.take(parent))
    before_first = pc.less(ordinal, first.take(parent))
    before_last = pc.less(ordinal, last.take(parent))
    roles = (before_first, pc.and_not(before_last, before_first), pc.invert(before_last))
    sizes = (first, pc.subtract(last, first), pc.add(pc.subtract(n, last), 1))
    parts = []
    for role, size in zip(roles, sizes, strict=True):
        offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(size)])
        lists = pa.LargeListArray.from_arrays(offsets, flat.filter(role))
        parts.append(pc.binary_join(lists, pa.scalar(b"", pa.large_binary())).cast(pa.large_string()))
    prefix, middle, suffix = parts

    marker = pc.match_substring_regex(texts, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    plain = pc.or_(pc.or_(marker, pc.equal(n, 0)), pc.greater_equal(modulo(h3, pa.scalar(100)), 100 - PLAIN_PERCENT))
    form = pc.if_else(plain, "plain", pc.if_else(pc.less(modulo(h4, pa.scalar(100)), SUFFIX_FIRST_PERCENT), "spm", "psm"))
    p, s, m, none = (pa.scalar(x, pa.large_string()) for x in (PREFIX, SUFFIX, MIDDLE, ""))
    psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, none)
    spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, none)
    output = pc.if_else(plain, texts.cast(pa.large_string()), pc.if_else(pc.equal(form, "spm"), spm, psm))
    null = pa.scalar(None, pa.int64())
    chars = [pc.if_else(plain, null, pc.utf8_length(x).cast(pa.int64())) for x in (prefix, middle)]
    return pa.StructArray.from_arrays([n, form, *chars, output.cast(pa.string())], ["n", "form", "prefix_chars", "middle_chars", "output"])


def in_portions(texts: pa.Array, *numbers: pa.Array) -> pa.Array:
    """:func:`rearranged` over runs of rows with a bounded size, as units take several times
    the memory of their text. A text is never divided."""
    read = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // PORTION_BYTES
    edges = [0, *(np.flatnonzero(np.diff(read)) + 1).tolist(), len(texts)]
    done = [rearranged(*(x.slice(a, b - a) for x in (texts, *numbers))) for a, b in zip(edges, edges[1:])]
    return pa.concat_arrays(done)


def random_numbers(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on ``key`` and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_middle(docs: DataFrame, into: str = "filled", key: str = "doc_id", text: str = "text", seed: int = SEED) -> DataFrame:
    """``docs`` with the column ``into`` (replaced if there is one): a struct of ``n`` (units),
    ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``: the text as it is, where it is empty, holds a marker or was drawn to stay. The
    choice and the cuts depend on ``key`` and ``seed``, so reruns and repeated rows agree.
    Null texts count as empty, and a null key as an empty one. All rows are kept."""

    @F.arrow_udf(RESULT)
    def fill(texts: pa.Array, h1: pa.Array, h2: pa.Array, h3: pa.Array, h4: pa.Array) -> pa.Array:
        return in_portions(texts, h1, h2, h3, h4)

    return docs.withColumn(into, fill(F.coalesce(text, F.lit("")), *random_numbers(F.col(key), seed)))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )


def fill_middle_in_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rearranges the whole text of every row of ``documents`` and takes it back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    back = restored(F.col("filled.output"), F.col("filled.form"))
    return fill_middle(docs).select(
        "doc_id",
        *[f"filled.{c}" for c in ("n", "form", "prefix_chars", "middle_chars")],
        F.sha2(F.col("filled.output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(back.cast("binary"), 256).alias("restored_sha256"),
    )

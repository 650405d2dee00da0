"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken ``target / size of the source`` times. The whole
part of that number is certain; the rest is a probability. Pivotal rounding settles two
documents at a time: it moves words from one to the other, at random but fairly, until one
of them is taken or not. Each keeps its probability, while the words taken stay the same.
Groups of documents are settled side by side and leave one open document each; these meet
again in ever fewer groups until one open document per source is left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendrank.llm.rows import KEYS, join_once, keys
from trendrank.llm.storage import checkpoint

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3.0
# Documents that are settled together.
GROUP_ROWS = 4_000
# Documents of a group that are settled against all smaller ones instead of in pairs.
LARGE = 64


def words(text: Column) -> Column:
    """The number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """``target`` words for each row of ``sizes(source, source_size)``, one row per source.

    Sources in code point order, null last, weigh ``weights`` in turn and share all words.
    None gets more than ``most`` times its size; what it would have had above that goes to
    the others by weight. With the sources ordered by ``most * size / weight``, those that
    reach their limit come first, so running totals tell where it stops.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((rank - 1) % len(weights) + 1).cast("int"))
    known = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    fill = F.col("limit") / F.col("weight")
    before = Window.orderBy(fill, F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.sum("limit").over(before) - F.col("limit")
    known = known.withColumn("total", F.sum("source_size").over(everything)).withColumn(
        "left", F.sum("weight").over(everything) - F.sum("weight").over(before) + F.col("weight")
    )
    known = known.withColumn("limited", full + fill * F.col("left") <= F.col("total"))
    rest = F.col("total") - F.coalesce(F.sum(F.when(F.col("limited"), F.col("limit"))).over(everything), F.lit(0.0))
    shares = F.sum(F.when(~F.col("limited"), F.col("weight"))).over(everything)
    target = F.when(F.col("limited"), F.col("limit")).otherwise(F.col("weight") * rest / shares)
    return known.select("source", "source_size", target.alias("target"))


def settle(size: np.ndarray, part: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, int]:
    """Rounds the probabilities ``part`` of documents of ``size`` words, largest first.
    Returns them with at most one still between 0 and 1, and its position or -1.

    One small document cannot settle a large one, so the ``LARGE`` largest exchange words
    with all that follow them together; after them, documents settle in pairs.
    """
    part = part.copy()
    live = np.flatnonzero((part > 0) & (part < 1))
    for nth, a in enumerate(live[:LARGE]):
        rest = live[nth + 1 :]
        there, room = size[rest] * part[rest], size[rest] * (1 - part[rest])
        up = min(size[a] * (1 - part[a]), there.sum())  # words that can move to a
        down = min(size[a] * part[a], room.sum())
        if up <= 0 or down <= 0:
            break
        if random.random() * (up + down) < down:
            part[a] += up / size[a]
            part[rest] *= 1 - up / there.sum()
        else:
            part[a] -= down / size[a]
            part[rest] += (1 - part[rest]) * down / room.sum()
        part = np.where(np.abs(part - np.round(part)) < 1e-9, np.round(part), part)
    done, sizes, open_at = part.tolist(), size.tolist(), -1
    for b, draw in zip(live.tolist(), random.random(len(live)).tolist(), strict=True):
        if not 0 < done[b] < 1:
            continue
        if open_at < 0:
            open_at = b
            continue
        a = open_at
        up = min(sizes[a] * (1 - done[a]), sizes[b] * done[b])
        down = min(sizes[a] * done[a], sizes[b] * (1 - done[b]))
        move = up if draw * (up + down) < down else -down
        for at, new in ((a, done[a] + move / sizes[a]), (b, done[b] - move / sizes[b])):
            done[at] = 0.0 if new < 1e-9 else 1.0 if new > 1 - 1e-9 else new
        open_at = next((at for at in (a, b) if 0 < done[at] < 1), -1)
    return np.array(done), open_at


def round_copies(rows: DataFrame, seed: int = 0) -> DataFrame:
    """``rows(..., source, size, copies)`` with ``copies`` made whole.

    Documents are put into groups of about ``GROUP_ROWS`` by a hash, so one huge source is
    dealt over many tasks, and repeated runs draw alike. Large documents go first: what
    stays open in the end is small, and so is its error.
    """
    others = [c for c in rows.columns if c not in ("source", "size", "copies")]
    groups = rows.groupBy("source").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("groups"))
    rows = rows.join(groups, rows.source.eqNullSafe(groups.source)).drop(groups.source)
    rows = rows.withColumn("group", F.pmod(F.xxhash64(F.lit(seed), *others, "size"), "groups"))
    schema = rows.withColumn("open", F.lit(False)).schema

    def settle_group(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values(["size", *others], ascending=False, kind="stable")
        whole = np.floor(docs.copies.to_numpy())
        draw = np.random.default_rng([seed, *map(int, docs[others[0]].iloc[:1] & 0x7FFFFFFF), len(docs)])
        part, open_at = settle(docs["size"].to_numpy(float), docs.copies.to_numpy() - whole, draw)
        return docs.assign(copies=whole + part, open=np.arange(len(docs)) == open_at)

    done = []
    while True:
        settled = checkpoint(rows.groupBy("source", "group").applyInPandas(settle_group, schema))
        done.append(settled.where("not open"))
        left = settled.where("open")
        if not left.where("groups > 1").limit(1).count():
            break
        fewer = F.ceil(F.col("groups") / GROUP_ROWS)
        rows = left.drop("open").withColumn("groups", fewer).withColumn("group", F.pmod("group", "groups"))
    # One document per source is still open: its own probability decides.
    luck = F.pmod(F.xxhash64(F.lit(seed), *others), F.lit(1 << 30)) / (1 << 30)
    whole = F.floor("copies")
    done.append(left.withColumn("copies", (whole + (luck < F.col("copies") - whole).cast("int")).cast("double")))
    out = done[0]
    for part in done[1:]:
        out = out.union(part)
    return out.drop("groups", "group", "open")


def copies_to_take(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, source, text)``: ``doc_id, source,
    size, source_size, target, copies`` and the row's keys. Null texts and texts without
    words have size 0 and are taken once; they add no words. Null sources are one source."""
    rows = checkpoint(docs.select("doc_id", "source", words(F.col("text")).alias("size"), *keys("doc_id", "text")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = checkpoint(source_targets(sizes, weights, most))
    rows = rows.join(targets, rows.source.eqNullSafe(targets.source)).drop(targets.source)
    empty = rows.where("size = 0").withColumn("copies", F.lit(1.0))
    worded = rows.where("size > 0").withColumn("copies", F.col("target") / F.col("source_size"))
    order = [*KEYS, "doc_id", "source_size", "target", "source", "size", "copies"]
    return round_copies(worded.select(*order)).select(*order).union(empty.select(*order))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """``docs`` mixed to the targets: each row as often as the mix takes it, or not at all."""
    taken = copies_to_take(docs, weights, most).groupBy(*KEYS).agg(F.sum("copies").cast("int").alias("_copies"))
    rows = join_once(docs, taken.where("_copies > 0"), "doc_id", "text")
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_copy", "_copies")


def mix_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mixes all of ``documents`` and tells how many words of each it takes."""
    taken = copies_to_take(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source"
    )

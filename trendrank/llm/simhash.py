"""Near duplicates by SimHash fingerprints and meet-in-the-middle ball hashing.

Two 64-bit fingerprints that differ in at most ``2r`` bits have a value between them that
differs from each in at most ``r`` bits. So every fingerprint stands for all its variants
within ``r`` flipped bits, and fingerprints that share a variant are near. Variants are
dealt out by their leading bits: a fingerprint travels once to each group of variants that
it can reach, and the variants themselves are made there.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.llm.components import connected_components
from trendrank.llm.rows import KEYS, join_once, keys
from trendrank.llm.storage import checkpoint

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

# Fingerprints that one group of variants should hold at most, before leading bits are added.
GROUP_FINGERPRINTS = 4_000
PREFIX_BITS = (6, 8, 10, 12, 14, 16, 20, 24, 32, 48, 64)


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one text: XXH64 of each run of words, a bit set where over half have it.
    A-Z count as lower case; words end at ASCII white space. A text with fewer words is one
    run, and one without words has fingerprint 0."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[s:e], SEED) for s, e in zip(starts, ends[-n:].tolist(), strict=True)]
    bits = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        part = np.array(hashes[at : at + 65_536], ">u8").view(np.uint8)
        bits += np.unpackbits(part).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(bits * 2 > n).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each whole text as a signed long. A null text counts as empty."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    return simhash(F.coalesce(text, F.lit("")).cast("binary"))


def flips(bits: int, radius: int) -> list[int]:
    """All masks of up to ``radius`` of the lowest ``bits`` bits."""
    return [sum(1 << i for i in c) for r in range(min(radius, bits) + 1) for c in combinations(range(bits), r)]


def linked_in_group(prints: np.ndarray, head: int, tails: list[np.ndarray], rest: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(fingerprint, smallest one that shares a variant with it)`` among ``prints``,
    over all variants whose bits above the lowest ``rest`` are ``head``. Bringing those bits
    to ``head`` spends flips; ``tails[spent]`` has the masks that are left for the others."""
    low = np.uint64((1 << rest) - 1)
    spent = np.bitwise_count((prints & ~low) ^ np.uint64(head << rest & 2**64 - 1))
    variants, owners = [], []
    for used, masks in enumerate(tails):
        mine = prints[spent == used]
        variants.append(((mine & low)[:, None] ^ masks).ravel())
        owners.append(np.repeat(mine, len(masks)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    ordered = np.sort(variant)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return prints[:0], prints[:0]
    at = np.minimum(np.searchsorted(shared, variant), len(shared) - 1)
    hit = shared[at] == variant
    at, owner = at[hit], owner[hit]
    least = np.full(len(shared), 2**64 - 1, np.uint64)
    np.minimum.at(least, at, owner)
    pairs = np.unique(np.stack([owner, least[at]], 1)[owner != least[at]], axis=0)
    return pairs[:, 0], pairs[:, 1]


def variant_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` among the distinct values ``prints(fingerprint)`` that join all
    within ``max_bits`` (an even number) bits of each other, directly or through others.

    Fingerprints that share a variant are all near one another, so each is linked only to
    the smallest. The number of leading bits is the first that keeps the largest group
    small; where fingerprints crowd together it rises, up to one group per variant.
    """
    if max_bits % 2 or not 0 < max_bits <= 8:
        raise ValueError(f"max_bits must be 2, 4, 6 or 8, not {max_bits}")
    radius = max_bits // 2
    for lead in PREFIX_BITS:
        heads = prints.groupBy(F.shiftrightunsigned("fingerprint", 64 - lead)).count()
        if (heads.agg(F.max("count")).first()[0] or 0) <= GROUP_FINGERPRINTS:
            break
    tails = [np.array(flips(64 - lead, radius - used), np.uint64) for used in range(radius + 1)]
    masks = [m - (m >> 63 << 64) for m in (f << 64 - lead for f in flips(lead, radius))]
    variant = F.explode(F.array(*map(F.lit, masks))).alias("mask")
    dealt = prints.select("fingerprint", variant).select(
        "fingerprint", F.shiftrightunsigned(F.col("fingerprint").bitwiseXOR(F.col("mask")), 64 - lead).alias("head")
    )

    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows.fingerprint.to_numpy(np.int64).view(np.uint64)
        near, least = linked_in_group(prints, int(key[0]), tails, 64 - lead)
        close = np.bitwise_count(near ^ least) <= max_bits
        return pd.DataFrame({"a": near[close].view(np.int64), "b": least[close].view(np.int64)})

    return dealt.groupBy("head").applyInPandas(links, "a long, b long")


def near_duplicates(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``prints(doc_id, fingerprint, ...)`` with ``component_id``: the smallest ``doc_id``
    among all rows reachable over fingerprints within ``max_bits`` bits. Null ids never
    are the smallest; a component that has no other id gets null."""
    prints = checkpoint(prints)
    values = checkpoint(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    groups = connected_components(variant_links(values.select("fingerprint"), max_bits))
    linked = checkpoint(values.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint"))
    named = linked.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = linked.join(named, "component").select("fingerprint", "component_id")
    # A fingerprint without near ones is a component of its own.
    named = values.join(named, "fingerprint", "left").select(
        "fingerprint", F.when(F.col("component_id").isNull(), F.col("least_id")).otherwise(F.col("component_id")).alias("component_id")
    )
    return prints.join(named, "fingerprint")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near duplicates: of each component the row with the smallest
    ``doc_id`` stays (null ids last). Of rows repeated under that id, one stays."""
    prints = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint"), *keys("doc_id", "text"))
    found = near_duplicates(prints, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *KEYS)).alias("first")
    group = F.coalesce("component_id", F.col("fingerprint"))
    kept = found.groupBy(F.col("component_id").isNull(), group).agg(first).select(*[f"first.{k}" for k in KEYS])
    return join_once(docs, kept, "doc_id", "text")


def fingerprint_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints the whole text of every row of ``documents`` and names its component."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = near_duplicates(docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

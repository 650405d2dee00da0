"""Finds benchmark passages in training texts and takes them out.

The benchmark's word n-grams go to every task as a hash set. Texts are scanned window by
window; a window whose hash is in the set is compared word by word, so a hit is never a
mere collision. Rows stay where they are: nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.llm.rows import portions
from trendrank.llm.storage import checkpoint

WINDOW_WORDS = 10

# Benchmark text that is sent to every task at once, in characters. A larger benchmark goes
# out in as many blocks as it takes, one after the other.
BLOCK_CHARS = 16_000_000
PIECE = 1_000_000

# Words are runs of digits, letters and anything beyond ASCII; A-Z count as lower case.
WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
BLANKS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

RESULT = "n_words long, n_hit long, items array<string>, spans array<int>"


def word_lists(text: str) -> Iterator[list[bytes]]:
    """The words of ``text`` in order, in portions."""
    data = text.encode().lower().translate(BLANKS)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def window_hashes(numbers: np.ndarray, size: int, factor: int) -> np.ndarray:
    """One hash for each run of ``size`` word numbers."""
    n = max(0, len(numbers) - size + 1)
    hashes = np.zeros(n, np.uint64)
    for i in range(size):
        hashes *= np.uint64(factor)
        hashes += numbers[i : i + n]
    return hashes


def ngram_set(items: list[tuple[str | None, str]], window_words: int) -> dict:
    """The n-grams of a benchmark: a number for each word, and for each length of window its
    hashes in order, with where each stands and whose it is."""
    numbers, flat, owner, starts = {}, [], [], {}
    for k, (_, text) in enumerate(items):
        words = [w for part in word_lists(text) for w in part]
        size = min(window_words, len(words))
        if size:
            starts.setdefault(size, []).append(len(flat) + np.arange(len(words) - size + 1))
        flat += [numbers.setdefault(w, len(numbers) + 1) for w in words]
        owner += [k] * len(words)
    flat = np.array(flat, np.uint64)
    factor = 0x9E3779B97F4A7C15
    while True:
        sets = []
        for size, at in starts.items():
            at = np.concatenate(at)
            hashes = window_hashes(flat, size, factor)[at]
            order = np.argsort(hashes, kind="stable")
            hashes, at = hashes[order], at[order]
            same = np.flatnonzero(hashes[1:] == hashes[:-1])
            if any((flat[at[same] + i] != flat[at[same + 1] + i]).any() for i in range(size)):
                break
            sets.append((size, hashes, at))
        else:
            names = [name for name, _ in items]
            return {"numbers": numbers, "flat": flat, "owner": np.array(owner, np.int64), "names": names, "sets": sets, "factor": factor}
        factor += 2  # Two different windows had the same hash.


def scan(texts: list[str], before: list[np.ndarray], ngrams: dict) -> Iterator[tuple[int, int, set[str], np.ndarray]]:
    """For each text: its words, how many of them are hit, the names of the items whose
    windows occur, and the hit stretches as word numbers (start, end, start, ...). The
    stretches in ``before`` count as hit too."""
    number, parts, ends, total = ngrams["numbers"].get, [], [], 0
    for text in texts:
        for words in word_lists(text):
            parts.append(np.fromiter(map(number, words, repeat(0)), np.uint64, len(words)))
            total += len(words)
        parts.append(np.zeros(1, np.uint64))  # No window spans two texts, as 0 is no word's number.
        total += 1
        ends.append(total)
    numbers, ends = np.concatenate(parts), np.array(ends)
    starts = np.concatenate(([0], ends[:-1]))
    edges = np.zeros(len(numbers) + 1, np.int64)
    for start, spans in zip(starts, before, strict=True):
        np.add.at(edges, start + np.asarray(spans[::2], np.int64), 1)
        np.add.at(edges, start + np.asarray(spans[1::2], np.int64), -1)
    named = [set() for _ in texts]
    for size, hashes, at in ngrams["sets"]:
        mine = window_hashes(numbers, size, ngrams["factor"])
        first = np.searchsorted(hashes, mine)
        hit = np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == mine)
        first = first[hit]
        real = np.ones(len(hit), bool)
        for i in range(size):
            real &= numbers[hit + i] == ngrams["flat"][at[first] + i]
        hit, first = hit[real], first[real]
        np.add.at(edges, hit, 1)
        np.add.at(edges, hit + size, -1)
        # Each window once per text, then all items that have it.
        where = np.searchsorted(ends, hit, "right")
        for text, k in np.unique(np.stack([where, first], 1), axis=0).tolist():
            last = np.searchsorted(hashes, hashes[k], "right")
            named[text].update(ngrams["names"][o] for o in np.unique(ngrams["owner"][at[k:last]]).tolist())
    covered = np.cumsum(edges) > 0
    turns = np.flatnonzero(np.diff(np.concatenate(([False], covered)).astype(np.int8)))
    for k, (start, end) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
        spans = turns[np.searchsorted(turns, start) : np.searchsorted(turns, end)] - start
        yield end - start - 1, int((spans[1::2] - spans[::2]).sum()), named[k] - {None}, spans


def find_leaks(docs: DataFrame, benchmark: DataFrame, into: str = "leaks", text: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the column ``into`` (replaced if there is one): a struct of ``n_words``,
    ``n_hit``, ``items`` and ``spans``.

    A window is ``window_words`` words in a row of an item of ``benchmark(item_id, text)``; a
    shorter item is one window. A word is hit if any window of any item occurs there.
    ``items`` names the items found, each once, in order as strings; an item without an id
    is found but not named. ``spans`` holds the hit stretches as word numbers from 0: start,
    end, start and so on. Null texts have no words. All rows are kept, repeated ones too."""
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), F.col("text").alias("content")).where("content is not null")
    chars = items.agg(F.sum(F.length("content"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    found = docs.withColumn(into, F.from_json(F.lit('{"items": [], "spans": []}'), RESULT))
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("name", "content"), F.lit(blocks)) == block)
        ngrams = ngram_set([tuple(r) for r in mine.toLocalIterator()], window_words)
        found = found.withColumn(into, scanned(F.col(text), F.col(into), docs.sparkSession.sparkContext.broadcast(ngrams)))
        if block + 1 < blocks:
            found = checkpoint(found)
    return found


def scanned(text: Column, before: Column, ngrams) -> Column:
    """Adds what the n-grams hit in ``text`` to what was found ``before``."""

    @F.pandas_udf(RESULT)
    def leaks(texts: pd.Series, names: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows, at = [], 0
        for run in portions(texts.tolist()):
            hits = scan(run, spans[at : at + len(run)].tolist(), ngrams.value) if run else ()
            for (n_words, n_hit, found, where), known in zip(hits, names[at : at + len(run)], strict=True):
                rows.append((n_words, n_hit, sorted(found.union(known)), where))
            at += len(run)
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])

    return leaks(F.coalesce(text, F.lit("")), before["items"], before["spans"])


def cut_words(text: str, spans: list[int]) -> str:
    """``text`` without the words in ``spans`` and what stands between them."""
    places = np.array([w.span() for w in WORD.finditer(text)])
    starts = [*places[spans[::2], 0].tolist(), len(text)]
    ends = [0, *(places[np.asarray(spans[1::2]) - 1, 1]).tolist()]
    return "".join(text[end:start] for end, start in zip(ends, starts, strict=True))


def without_leaks(docs: DataFrame, benchmark: DataFrame, most: float = 0.5, text: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without benchmark passages: a document with more than the share ``most`` of
    its words hit goes, from any other the hit stretches are cut. Texts without a hit stay
    as they are, null and empty ones too."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, s) if len(s) else t for t, s in zip(texts, spans, strict=True)], dtype=object)

    found = find_leaks(docs, benchmark, "_leaks", text, window_words)
    found = found.where(F.col("_leaks.n_hit") <= most * F.col("_leaks.n_words"))
    return found.withColumn(text, cut(F.col(text), F.col("_leaks.spans"))).drop("_leaks")


def leaks_in_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Looks for the passages of ``benchmark`` in the whole text of every row of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )

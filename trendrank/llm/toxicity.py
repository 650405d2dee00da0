"""Toxicity scores from averaged subword vectors and a linear softmax.

A word is the mean of the vectors of its character n-grams, so a misspelt or inflected
word that was never seen still resembles those it shares n-grams with. A passage is the
mean of its words, and a linear softmax over that mean says how likely it is toxic. Vectors
and softmax are trained together. A text is as toxic as its most toxic passage; averaging
over a whole long text would drown a few words.

With two classes only the difference of the two softmax rows matters, and every score is a
mean of one number per n-gram. Scoring therefore needs a single table of numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.llm.rows import portions

# Labelled texts of each class that a model is fitted on, at most.
MAX_TEXTS_PER_CLASS = 4_000

PASSAGE_WORDS = 4
NGRAMS = (3, 4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 8
CACHE_ENTRIES = 500_000

find_words = re.compile(r"[^\W\d_]+").findall


@dataclass
class Subwords:
    """The n-gram buckets of some words: those of word ``i`` are ``ids[start[i]:start[i + 1]]``."""

    ids: np.ndarray
    start: np.ndarray


def subwords(words: list[str]) -> Subwords:
    """Hashes every character n-gram of each word, its ends marked, into a bucket. Each word
    has at least one. Many words are hashed in portions, which bounds the memory."""
    if len(words) > 50_000:
        parts = [subwords(words[i : i + 50_000]) for i in range(0, len(words), 50_000)]
        sizes = np.concatenate([np.diff(p.start) for p in parts])
        return Subwords(np.concatenate([p.ids for p in parts]), np.concatenate(([0], np.cumsum(sizes))))
    chars = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), sizes)
    found, owner = [], []
    for n in NGRAMS:
        if len(chars) < n:
            continue
        value = np.full(len(chars) - n + 1, n, np.uint64)
        for i in range(n):
            value = (value ^ chars[i : len(chars) - n + 1 + i]) * np.uint64(0x100000001B3)
        whole = word[: len(value)] == word[n - 1 :]
        found.append(((value ^ value >> np.uint64(29)) % np.uint64(BUCKETS))[whole].astype(np.int32))
        owner.append(word[: len(value)][whole])
    ids, owner = np.concatenate(found or [np.zeros(0, np.int32)]), np.concatenate(owner or [np.zeros(0, np.int64)])
    order = np.argsort(owner, kind="stable")
    start = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(words)))))
    return Subwords(ids[order], start)


@dataclass
class Model:
    """``weights``: what each n-gram bucket adds; ``bias``: the log odds of a neutral passage."""

    weights: np.ndarray
    bias: float

    def word_scores(self, grams: Subwords) -> np.ndarray:
        if not len(grams.ids):
            return np.zeros(0)
        return np.add.reduceat(self.weights[grams.ids], grams.start[:-1]) / np.diff(grams.start)


def passages(n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of a text's passages. The last one is moved back to full length."""
    start = np.arange(0, max(n_words, 1), PASSAGE_WORDS)
    start[-1] = max(0, min(start[-1], n_words - PASSAGE_WORDS))
    return start, np.minimum(start + PASSAGE_WORDS, n_words)


def train(texts: list[str], toxic: np.ndarray, rounds: int = 14, steps: int = 8, seed: int = 7) -> Model:
    """Fits n-gram vectors and the softmax together by AdaGrad. In each round a text is
    represented by the passage that the model finds most toxic so far (at first by random
    ones), so that clean text which looks toxic is what the model learns from."""
    if not len(texts) or toxic.all() or not toxic.any():
        share = float(np.mean(toxic)) if len(texts) else 0.0
        return Model(np.zeros(BUCKETS, np.float32), 10.0 * (2 * share - 1))
    rng = np.random.default_rng(seed)
    vocabulary: dict[str, int] = {}
    number = lambda text: [vocabulary.setdefault(w, len(vocabulary)) for w in find_words(text.lower())]
    rows = [np.array(number(t), np.int32) for t in texts]
    grams = subwords(list(vocabulary))
    words = np.concatenate(rows)
    first = np.cumsum([0, *map(len, rows)])
    spans = [passages(len(r)) for r in rows]
    starts = np.concatenate([s + f for (s, _), f in zip(spans, first[:-1], strict=True)])
    ends = np.concatenate([e + f for (_, e), f in zip(spans, first[:-1], strict=True)])
    text = np.repeat(np.arange(len(rows)), [len(s) for s, _ in spans])

    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.1, DIMENSIONS).astype(np.float32)  # toxic row less the other
    bias, seen_v, seen_s, seen_b = 0.0, np.full(BUCKETS, 1e-6, np.float32), np.full(DIMENSIONS, 1e-6, np.float32), 1e-6
    balance = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    for turn in range(rounds):
        if turn < 3:
            rank = rng.random(len(text))
        else:
            model = Model(vectors @ softmax, bias)
            total = np.concatenate(([0.0], np.cumsum(model.word_scores(grams)[words])))
            rank = (total[ends] - total[starts]) / np.maximum(1, ends - starts)
        best = np.lexsort((rank, text))
        best = best[np.append(text[best][1:] != text[best][:-1], True)]
        size = ends[best] - starts[best]
        at = np.repeat(starts[best] - np.cumsum(size) + size, size) + np.arange(size.sum())
        word, owner = words[at], np.repeat(np.arange(len(best)), size)
        n = np.diff(grams.start)[word]
        ids = grams.ids[np.repeat(grams.start[word] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        share = np.repeat(1 / (np.maximum(1, n) * size[owner]), n)
        owner = np.repeat(owner, n)
        for _ in range(steps):
            logit = bias + np.bincount(owner, (vectors @ softmax)[ids] * share, len(best))
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic) * balance
            # The gradient of every vector is a multiple of the softmax row.
            pull = np.bincount(ids, error[owner] * share, BUCKETS).astype(np.float32)
            slope = pull @ vectors
            touched = np.flatnonzero(pull)
            seen_v[touched] += (pull[touched] ** 2) * float(softmax @ softmax)
            vectors[touched] -= 0.5 * (pull[touched] / np.sqrt(seen_v[touched]))[:, None] * softmax
            seen_s += slope**2
            softmax -= 0.5 * slope / np.sqrt(seen_s)
            seen_b += error.sum() ** 2
            bias -= 0.5 * error.sum() / np.sqrt(seen_b)
    return Model(vectors @ softmax, float(bias))


class Scorer:
    """Scores texts in one task, remembering the score of frequent words."""

    def __init__(self, model: Model):
        self.model = model
        self.cache: dict[str, list[float]] = {}

    def learn(self, chunks: list[str]) -> None:
        """Remembers the scores of the words in each stretch without white space."""
        rows = [find_words(c.lower()) for c in chunks]
        scores = self.model.word_scores(subwords([w for r in rows for w in r])).tolist() if any(rows) else []
        at = 0
        for chunk, row in zip(chunks, rows, strict=True):
            self.cache[chunk] = scores[at : at + len(row)]
            at += len(row)

    def score(self, texts: list[str]) -> list[float]:
        rows = [t.split() for t in texts]
        if len(self.cache) > CACHE_ENTRIES:
            self.cache.clear()
        self.learn(list({c for row in rows for c in row if c not in self.cache}))
        out = []
        for row in rows:
            words = np.array([s for c in row for s in self.cache[c]])
            start, end = passages(len(words))
            total = np.concatenate(([0.0], np.cumsum(words)))
            best = ((total[end] - total[start]) / np.maximum(1, end - start)).max()
            out.append(float(1 / (1 + np.exp(-np.clip(best + self.model.bias, -30, 30)))))
        return out


def fit(docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_TEXTS_PER_CLASS) -> Model:
    """A model learned from ``labels(doc_id, toxic)`` and the texts of those documents. Of
    each class the ``max_per_class`` ids with the smallest hashes are used. Of repeated
    labels the toxic one counts, of repeated ids one text; unlabelled rows teach nothing."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = [
        known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class) for c in (0, 1)
    ]
    sample = sample[0].union(sample[1])  # at most twice max_per_class ids
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame({"doc_id": [], "toxic": [], "text": []})]).sort_values("doc_id")
        model = train(rows.text.fillna("").tolist(), rows.toxic.to_numpy() == 1)
        yield pd.DataFrame({"weights": [model.weights.astype("<f4").tobytes()], "bias": [model.bias]})

    # The sample is bounded, so one task can hold it.
    fitted = texts.coalesce(1).mapInPandas(learn, "weights binary, bias double").first()
    if fitted is None:  # an empty sample may have no task at all
        return train([], np.zeros(0, bool))
    return Model(np.frombuffer(fitted.weights, "<f4"), fitted.bias)


def toxicity(text: Column, model: Model) -> Column:
    """The probability that each whole text is toxic. A null text counts as an empty one;
    a text without words gets the score of a neutral passage."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for texts in batches:
            yield pd.Series([s for run in portions(texts) for s in scorer.score(run)], dtype=float)

    return scores(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without rows that score ``threshold`` or more."""
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(toxicity(F.col("text"), model) < threshold)


def score_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every row of ``documents`` by a model that never saw the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

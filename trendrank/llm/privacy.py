"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by pattern. Removing them is not enough if a word beside
them says whose they are, so the corpus is asked how much each word reveals: with ``c`` an
address or number and ``t`` a word near it, the share ``pmi(c, t) / information(c)`` is 1 if
``t`` occurs with nothing but ``c``, and about 0 if it occurs with everything. Both are
counted in documents, ``t`` in all whole texts. Words above one threshold are generalised,
above a higher one removed, wherever they stand in a document that holds ``c``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from string import ascii_letters, digits

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.llm.rows import KEYS, keys
from trendrank.llm.storage import checkpoint

KINDS = ("email", "ip", "card", "phone")

# A word counts as near if it reaches within so many characters.
NEAR_CHARS = 40
GENERALISE, REMOVE = 0.8, 0.95
# Distinct words a task counts before it passes the counts on.
COUNTED_WORDS = 300_000

LOCAL_PART = ascii_letters + digits + "._%+-"
domain = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
# The look-behind only saves time: a match never starts within a run of digits.
find_ip = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++").finditer
find_card = re.compile(r"[0-9](?:[\x20-]?[0-9])+").finditer
find_phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]").finditer
words_in = re.compile(r"[^\W\d_]+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: before each ``@`` the longest possible local part."""
    start, at = 0, text.find("@")
    while at >= 0:
        before = text[start:at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        found = domain(text, at) if local else None
        if found:
            yield at - local, found.end()
        start = found.end() if found else at + 1
        at = text.find("@", start)


def luhn(number: str) -> bool:
    doubled = "0246813579"
    return sum(int(doubled[int(d)]) if i % 2 else int(d) for i, d in enumerate(reversed(number))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all personal data, by start and then kind."""
    spans = [(s, 0, e) for s, e in emails(text)]
    for m in find_ip(text):
        if all(len(p) < 4 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m.group().split("."))):
            spans.append((m.start(), 1, m.end()))
    for m in find_card(text):
        number = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(number) <= 19 and luhn(number):
            spans.append((m.start(), 2, m.end()))
    for m in find_phone(text):
        if 10 <= sum(c in digits for c in m.group()) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def surroundings(text: str, spans: list[tuple[int, int, int]]) -> tuple[list[dict], list[dict]]:
    """Each distinct value with each distinct word near it, and where in the whole text those
    words stand: those of a word are ``many`` items of the second list from ``first`` on. A value
    comes once without a word too. Words inside personal data do not count."""
    import xxhash

    taken = np.array([(s, e) for s, _, e in spans])
    reach = np.maximum.accumulate(taken[:, 1])
    words = [(m.group().lower(), m.start(), m.end()) for m in words_in.finditer(text)]
    begin, end = np.array([w[1] for w in words], int), np.array([w[2] for w in words], int)
    before = np.searchsorted(taken[:, 0], end)  # spans that start before the word ends
    free = (before == 0) | (reach[before - 1] <= begin)
    pairs: dict[tuple, None] = {}
    for start, kind, stop in spans:
        value = "".join(c for c in text[start:stop].lower() if c.isalnum() or c in "@.")
        value = xxhash.xxh3_64_intdigest(f"{KINDS[kind]}:{value}") - (1 << 63)
        pairs[value, None] = None
        for i in range(np.searchsorted(end, start - NEAR_CHARS, "right"), np.searchsorted(begin, stop + NEAR_CHARS)):
            if free[i]:
                pairs[value, words[i][0]] = None
    at: dict[str | None, list[dict]] = {w: [] for _, w in pairs}
    for (word, start, stop), counts in zip(words, free, strict=True):
        if counts and word in at:
            at[word].append({"start": start, "end": stop})
    first = dict(zip(at, accumulate(map(len, at.values()), initial=0)))
    near = [{"value": v, "word": w, "first": first[w], "many": len(at[w])} for v, w in pairs]
    return near, [place for places in at.values() for place in places]


SPAN = "struct<start:int,kind:int,end:int>"
NEAR = "struct<value:long,word:string,first:int,many:int>"
PLACE = "struct<start:int,end:int>"


def detect(text: Column) -> Column:
    """The spans of each text, the words near them and the places of those words."""

    @F.pandas_udf(f"spans array<{SPAN}>, near array<{NEAR}>, places array<{PLACE}>")
    def found(texts: pd.Series) -> pd.DataFrame:
        spans = [base_spans(t) for t in texts]
        around = [surroundings(t, s) if s else ([], []) for t, s in zip(texts, spans, strict=True)]
        named = [[{"start": a, "kind": k, "end": b} for a, k, b in s] for s in spans]
        columns = {"spans": named, "near": [n for n, _ in around], "places": [p for _, p in around]}
        return pd.DataFrame({k: pd.Series(v, dtype=object) for k, v in columns.items()})

    return found(F.coalesce(text, F.lit("")))


def document_frequencies(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, anywhere)``: how many whole texts hold each word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for one in batch["text"]:
                counts.update(set(words_in.findall(one.lower())))
                if len(counts) > COUNTED_WORDS:
                    yield pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": pd.Series(list(counts.values()), dtype="int64")})
                    counts.clear()
        yield pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": pd.Series(list(counts.values()), dtype="int64")})

    texts = docs.select(F.col(text).alias("text")).where("text is not null")
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("anywhere"))


def revealing_words(near: DataFrame, frequencies: DataFrame, total: int) -> DataFrame:
    """``(value, word, disclosure)`` of the words that give a value away. ``near(value, word)``
    has a row for each document with both, and one without a word for each with the value;
    ``frequencies(word, anywhere)`` are those of all ``total`` documents."""
    pairs = checkpoint(near.groupBy("value", "word").agg(F.count("*").alias("both")))
    holders = pairs.where("word is null").select("value", F.col("both").alias("holders"))
    pmi = F.log2(F.col("both") * total / (F.col("holders") * F.col("anywhere")))
    information = F.log2(total / F.col("holders"))
    share = F.when(information > 0, pmi / information).otherwise(0.0)
    judged = pairs.where("word is not null").join(frequencies, "word").join(holders, "value")
    return judged.select("value", "word", share.alias("disclosure")).where(F.col("disclosure") >= GENERALISE)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, but with ``spans``: an array of ``(start, kind, end)`` in
    order, code points, end exclusive. Kinds 0 to 3 are ``KINDS``; 4 is a word to generalise
    and 5 one to remove. A null text counts as empty. Every row stays, repeated ones too. A
    column ``spans`` that ``docs`` has already is replaced."""
    found = docs.withColumn("_found", detect(F.col(text))).drop(text, "spans")
    parts = {"spans": F.col("_found.spans"), "_near": F.col("_found.near"), "_places": F.col("_found.places")}
    rows = checkpoint(found.withColumns(parts).drop("_found").withColumn("_row", F.monotonically_increasing_id()))
    near = rows.where(F.size("_near") > 0).select("_row", F.explode("_near").alias("n")).select("_row", "n.*")
    revealing = revealing_words(near, document_frequencies(docs, text), rows.count())
    kind = F.when(F.col("disclosure") >= REMOVE, 5).otherwise(4)
    words = near.join(revealing, ["value", "word"]).groupBy("_row", "first", "many").agg(F.max(kind).alias("kind"))
    words = words.groupBy("_row").agg(F.collect_list(F.struct("first", "many", "kind")).alias("_words"))
    joined = rows.drop("_near").join(words, "_row", "left").drop("_row")
    everywhere = F.flatten(F.transform("_words", lambda w: F.transform(
        F.slice("_places", w["first"] + 1, w["many"]), lambda p: F.struct(p["start"].alias("start"), w["kind"].alias("kind"), p["end"].alias("end"))
    )))
    none = F.array().cast(f"array<{SPAN}>")
    return joined.withColumn("spans", F.sort_array(F.concat("spans", F.coalesce(everywhere, none)))).drop("_words", "_places")


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` with personal data replaced by its kind in brackets,
    revealing words by ``[word]`` or nothing. Other rows and columns stay as they are."""
    found = find_personal_data(docs.select(*keys("doc_id", "text"), "text")).where(F.size("spans") > 0)
    found = found.groupBy(*KEYS).agg(F.first("spans").alias("_spans"))

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, spans: pd.Series) -> pd.Series:
        marks = [f"[{k}]" for k in KINDS] + ["[word]", ""]
        out = []
        for text, row in zip(texts, spans, strict=True):
            parts, at = [], 0
            for s in row:
                if s["end"] > at:  # spans of two kinds may overlap
                    parts += [text[at : max(at, s["start"])], marks[s["kind"]] if s["start"] >= at else ""]
                    at = s["end"]
            out.append("".join(parts) + text[at:])
        return pd.Series(out, dtype=object)

    joined = docs.select("*", *keys("doc_id", "text")).join(found, KEYS, "left").drop(*KEYS)
    with_data = joined.where("_spans is not null").withColumn("text", replaced("text", "_spans"))
    return joined.where("_spans is null").union(with_data).drop("_spans")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in (*KINDS, "word", "word")])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_in_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Finds personal data in the whole text of every row of ``documents``."""
    rows = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return rows.select(
        "doc_id",
        *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < len(KINDS))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )

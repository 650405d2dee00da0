"""Texts that are long in an unusual way, and tables whose columns are named like results.

All credentials and addresses here are made up for the tests.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from trendrank.llm import mixing, privacy, secrets


def test_address_parts_with_many_zeros(spark):
    text = f"at {'0' * 5_000}10.0.{'0' * 9}.7 or 1.2.3.{'0' * 5_000}256"
    row = privacy.find_personal_data(spark.createDataFrame([(1, text, "own")], "doc_id long, text string, spans string")).first()
    assert [(s.start, s.kind) for s in row.spans if s.kind < 4] == [(3, 1)]


def test_words_of_a_text_that_ends_in_a_million_spaces(spark):
    texts = ["one  two\tthree" + " " * 1_000_000, " " * 1_000_000, " a", "", None, "é è 漢"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.n for r in rows.select("i", mixing.words(F.col("text")).alias("n")).collect()}
    assert got == {i: len(re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t in enumerate(texts)}


def test_a_hundred_thousand_secrets_in_one_text(spark):
    """Positions equal those of a search through the text, beyond one go of running totals too."""
    made_up = [f"{'é' * (i % 3)}{i:024x}" for i in range(100_000)]
    docs = spark.createDataFrame([(1, " ".join(made_up), "a", 5), (2, "x" + made_up[3] + "\ntoken: hunter2!", "b", 6)], "doc_id long, text string, source string, secrets int")
    rows = {r.doc_id: r.secrets for r in secrets.find_secrets(docs, "doc_id", "source").collect()}
    assert [(s.start, s.end) for s in rows[1]] == [m.span() for m in re.finditer("[0-9a-f]{24,}", " ".join(made_up))]
    assert [(s.kind, s.start, s.end) for s in rows[2]] == [("hex", 1, 25), ("assign", 26, 40)]

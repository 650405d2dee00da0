"""Spelling variants, benchmark passages and fill-in-the-middle texts against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trendrank.llm import decontaminate, fill_middle, spelling

ODD = [
    (1, "a b c d e f", "x"),
    (1, "a b c d e f", "x"),
    (2, None, None),
    (None, "", "x"),
    (3, "lang " * 40_000, None),
    (4, "Ünï 漢字 🙂 \\ <P> \t\n\x00", "x"),
]
SCHEMA = "doc_id long, text string, leaks string"


def near(a: str, b: str) -> bool:
    """Edit distance 1, straight from its definition."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def usual(counts: dict[str, int]) -> dict[str, tuple]:
    """Every word with its root, count, near words and form by comparing all pairs."""
    by = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in by.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}
    rows = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows[w] = (form.get(w), root, counts[w], len(by[w]), counts.get(form.get(w)))
    return rows


@pytest.mark.parametrize("subtree_words", [12_000, 5])
def test_variants_equal_all_pairs(spark, monkeypatch, subtree_words):
    """Also where the trie is cut into many small subtrees."""
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", subtree_words)
    draw = random.Random(5)
    words = {"".join(draw.choices("abqzéÀ", k=draw.choice([3, 4, 5]))) for _ in range(250)}
    words |= {"x" * n for n in (99, 100, 101)} | {"ab" * 50, "ab" * 49 + "ba", "ab" * 49 + "aa"}
    counts = {w: int(10 ** draw.uniform(0, 4)) for w in sorted(words)}
    rows = spelling.usual_spellings(spark.createDataFrame([*counts.items(), (None, 7)], "word string, n long"))
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows.collect()} == usual(counts)


def test_word_counts_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 40)
    monkeypatch.setattr(spelling, "HELD_WORDS", 3)
    texts = ["Élégante élégante ELEGANTE x漢字elegante_elegante9", "ÿsonderÿ sonder" * 30, "a" * 500, "", None, "kürzest-längste", "short"]
    want = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) if len(w) >= 7)
    docs = spark.createDataFrame([(t, 1) for t in texts * 2], "text string, n int")
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == {w: 2 * n for w, n in want.items()}


def test_variants_of_odd_and_empty_tables(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    assert spelling.spelling_variants(docs).count() == 0
    assert [r.word for r in spelling.spelling_variants(docs, least_letters=4).collect()] == ["lang"]
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def leaks(text: str, items: list[tuple], size: int) -> tuple:
    """Hit words and items found, trying every window at every place."""
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, names = split(text), set(), set()
    for name, content in items:
        item = split(content)
        n = min(size, len(item))
        for k in range(len(item) - n + 1 if n else 0):
            for i in range(len(words) - n + 1):
                if words[i : i + n] == item[k : k + n]:
                    hit |= set(range(i, i + n))
                    names |= {str(name)} if name is not None else set()
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("block_chars", [16_000_000, 200])
def test_leaks_equal_trying_every_window(spark, monkeypatch, block_chars):
    """Also where the benchmark goes out in several blocks."""
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(decontaminate, "PIECE", 20)
    draw = random.Random(7)
    text = lambda n: "".join(draw.choice(["one", "Two", "três", "4", "漢"]) + draw.choice([" ", "-", ". "]) for _ in range(n))
    items = [(k, text(draw.choice([0, 2, 3, 4, 9]))) for k in range(40)] + [(None, "one one one"), (3, None), (3, "4 4 4 4"), (11, "! ?")]
    rows = [(k, text(draw.choice([0, 1, 3, 30])), "x") for k in range(60)] + ODD
    found = decontaminate.find_leaks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"), window_words=4)
    got = sorted((r.text or "", r.leaks.n_words, r.leaks.n_hit, r.leaks["items"]) for r in found.collect())
    assert got == sorted((t or "", *leaks(t, items, 4)) for _, t, _ in rows)
    assert any(g[2] for g in got) and any(g[1] > g[2] for g in got)


def test_leaked_passages_are_cut(spark):
    passage = "How many moons does the made-up planet Zorb have?"
    rows = [(1, f"Before it. {passage.upper()} After it, much more is said of other things."), (2, passage), (3, "clean text"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(9, passage)], "item_id long, text string")
    kept = {r.doc_id: r.text for r in decontaminate.without_leaks(docs, bench).collect()}
    assert kept == {1: "Before it. ? After it, much more is said of other things.", 3: "clean text", 4: None, 5: ""}
    assert decontaminate.without_leaks(docs, bench.limit(0)).count() == 5
    assert decontaminate.find_leaks(docs.limit(0), bench).count() == 0


def filled(doc_id: int | None, text: str) -> tuple:
    """The rearranged text, unit by unit."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_filled_middles_equal_unit_by_unit(spark, monkeypatch):
    monkeypatch.setattr(fill_middle, "PORTION_BYTES", 100)
    draw = random.Random(3)
    rows = [(k, "".join(draw.choices(["Ab", "z", " ", "\n", "é", "漢", "🙂", "9", "<"], k=draw.randrange(30))), None) for k in range(200)]
    docs = spark.createDataFrame(rows + ODD, SCHEMA)
    found = fill_middle.fill_middle(docs, into="leaks").withColumn("back", fill_middle.restored(F.col("leaks.output"), F.col("leaks.form")))
    forms = Counter()
    for r in found.collect():
        assert tuple(r.leaks) == filled(r.doc_id, r.text or "")
        assert r.back == (r.text or "")
        forms[r.leaks.form] += 1
    assert len(forms) == 3 and sum(forms.values()) == len(rows) + len(ODD)
    assert fill_middle.fill_middle(docs.limit(0)).count() == 0

"""Groups spelling variants of words by a trie of letter counts.

Words are arranged by how often they use each group of letters: one level of the trie per
group. Words one edit apart differ by at most one letter too many and one too few, so a
depth-first search from a word spends a budget of one of each, and the words at the leaves
it reaches are verified. The top of the trie cuts it into subtrees of bounded size, and
each is searched by one task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.llm.storage import checkpoint

# The letters of each level: usual ones alone, rare ones together, then accented ones.
GROUPS = (*"enatiosrhldcu", "fm", "gp", "bwy", "jkqvxz", "".join(map(chr, range(0xC0, 0x100))))
LEVELS = bytes(next((i for i, g in enumerate(GROUPS) if chr(b) in g), 255) for b in range(256))
LETTERS_OF = [set(g) for g in GROUPS]
SHARED = [g for g in LETTERS_OF if len(g) > 1]
# Longer words are compared letter by letter.
LONG_WORD = 60
LEAST_LETTERS = 7
LEAST_COUNT = 2
# A form is at least so many times as frequent as its variant.
FORM_RATIO = 10

# A subtree holds up to so many words. It may hold more once there would be over
# MOST_CROWDED larger nodes on a level, as every task is sent their list.
SUBTREE_WORDS = 12_000
MOST_CROWDED = 10_000

# Latin-1 bytes with everything but small and accented letters blanked.
LETTERS = bytes(b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
PIECE = 1_000_000
# Distinct words that a task holds before it passes their counts on.
HELD_WORDS = 100_000


def long_runs(text: str, least: int) -> Iterator[list[bytes]]:
    """The runs of at least ``least`` letters in ``text``, in portions, as Latin-1 with A-Z in lower case."""
    data = text.encode("latin-1", "replace").lower().translate(LETTERS)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        yield [w for w in data[at:end].split() if len(w) >= least]
        at = end


def word_counts(docs: DataFrame, text: str = "text", least: int = LEAST_LETTERS) -> DataFrame:
    """``(word, n)`` for all words of at least ``least`` letters (A-Z, a-z and U+00C0 to
    U+00FF) in the whole texts of ``docs``, A-Z in lower case. A null text holds none.
    Counts are summed up in each task before they are shuffled, so a word that fills the
    corpus is a few rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for batch in batches:
            for content in batch.content:
                for words in long_runs(content, least):
                    total.update(words)
                if len(total) > HELD_WORDS:
                    yield frame(total)
                    total = Counter()
        if total:
            yield frame(total)

    def frame(total: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": [w.decode("latin-1") for w in total], "n": list(total.values())})

    counted = docs.select(F.col(text).alias("content")).where("content is not null").mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def letter_count(word: Column, letters: str) -> Column:
    return F.length(word) - F.length(F.translate(word, letters, ""))


def crowded_nodes(words: DataFrame) -> set[str]:
    """The nodes of the trie with more words than one task should search, as their counts
    joined by commas. There are at most ``MOST_CROWDED`` on each level."""
    most = max(SUBTREE_WORDS, words.count() // MOST_CROWDED)
    counts = [letter_count(F.col("word"), letters).cast("string") for letters in GROUPS]
    crowded = set()
    for level in range(len(GROUPS) - 1):
        sizes = words.groupBy(F.concat_ws(",", *counts[:level]).alias("node")).count()
        found = [r.node for r in sizes.where(F.col("count") > most).collect()]
        if not found:
            break
        crowded.update(found)
    return crowded


def profile(word: str) -> tuple[int, ...]:
    """How many letters of each group ``word`` has."""
    return tuple(map(word.encode("latin-1").translate(LEVELS).count, range(len(GROUPS))))


def subtrees_reached(counts: tuple[int, ...], crowded: set[str]) -> Iterator[tuple[str, int, int]]:
    """The subtrees below the crowded top of the trie that a search from ``counts`` reaches,
    with the levels where it has spent its surplus and its deficit (-1: not yet)."""
    stack = [("", 0, -1, -1)]
    while stack:
        node, level, surplus, deficit = stack.pop()
        if node not in crowded:
            yield node, surplus, deficit
            continue
        before, n = node and node + ",", counts[level]
        stack.append((f"{before}{n}", level + 1, surplus, deficit))
        if surplus < 0 and n:
            stack.append((f"{before}{n - 1}", level + 1, level, deficit))
        elif surplus >= 0 and deficit < 0:
            stack.append((f"{before}{n + 1}", level + 1, surplus, level))


def leaves_reached(tree: dict, counts: tuple[int, ...], level: int, surplus: int, deficit: int) -> Iterator[tuple[Leaf, int, int]]:
    """Searches the trie depth-first for leaves where ``counts`` has at most one letter too
    many and then, on a later level, at most one too few. The order finds each pair of
    words from one side only. Gives the words of each leaf and where the budget went."""
    stack = [(tree, level, surplus, deficit)]
    while stack:
        node, level, surplus, deficit = stack.pop()
        if level == len(counts):
            yield node, surplus, deficit
            continue
        n = counts[level]
        if n in node:
            stack.append((node[n], level + 1, surplus, deficit))
        if surplus < 0:
            if n - 1 in node:
                stack.append((node[n - 1], level + 1, level, deficit))
        elif deficit < 0 and n + 1 in node:
            stack.append((node[n + 1], level + 1, surplus, level))


def one_edit(longer: str, word: str) -> bool:
    """Whether one letter of ``longer`` deleted or replaced gives ``word``."""
    at = next((i for i, (a, b) in enumerate(zip(longer, word)) if a != b), len(word))
    return longer[at + 1 :] == word[at + (len(word) == len(longer)) :] and longer != word


class Leaf(dict):
    """Words with the same letter counts, and how often each occurs."""

    @cached_property
    def letters(self) -> set[str]:
        return set().union(*self)


def near_pairs(words: Leaf, leaf: Leaf, surplus: int, deficit: int) -> set[tuple[str, str]]:
    """The pairs one edit apart of a word of ``words`` and one of ``leaf``. A letter of group
    ``surplus`` goes and one of group ``deficit`` comes, if any. Where the counts are the
    same (``surplus`` is -1), a letter gives way to a later one of its group."""
    if len(next(iter(words))) > LONG_WORD:
        return {(a, b) for a in words for b in leaf if one_edit(a, b) and (surplus >= 0 or a < b)}
    if surplus < 0:
        swaps = [(old, new) for g in SHARED for old in g & words.letters for new in g & leaf.letters if old < new]
    else:
        come = LETTERS_OF[deficit] & leaf.letters if deficit >= 0 else [""]
        swaps = [(old, new) for old in LETTERS_OF[surplus] & words.letters for new in come]
    found = set()
    for old, new in swaps:
        for word in words:
            at = word.find(old)
            while at >= 0:
                edited = word[:at] + new + word[at + 1 :]
                if edited in leaf:
                    found.add((word, edited))
                at = word.find(old, at + 1)
    return found


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words(word, n)`` that differ by exactly one inserted, deleted or
    replaced letter, once each, as ``(a, a_n, b, b_n)``."""
    crowded = words.sparkSession.sparkContext.broadcast(crowded_nodes(words))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (node, surplus, deficit, word, n)
                for word, n in zip(batch.word, batch.n, strict=True)
                for node, surplus, deficit in subtrees_reached(profile(word), crowded.value)
            ]
            yield pd.DataFrame(rows, columns=["node", "surplus", "deficit", "word", "n"])

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        level = len(key[0].split(",")) if key[0] else 0
        alike = defaultdict(Leaf)
        for surplus, deficit, word, n in zip(rows.surplus, rows.deficit, rows.word, rows.n, strict=True):
            alike[profile(word), surplus, deficit][word] = n
        tree = {}
        for (counts, surplus, _), mine in alike.items():
            if surplus < 0:
                node = tree
                for n in counts[level:-1]:
                    node = node.setdefault(n, {})
                node[counts[-1]] = mine
        pairs = [
            (a, mine[a], b, leaf[b])
            for (counts, *spent), mine in alike.items()
            for leaf, surplus, deficit in leaves_reached(tree, counts, level, *spent)
            for a, b in near_pairs(mine, leaf, surplus, deficit)
        ]
        return pd.DataFrame(pairs, columns=["a", "a_n", "b", "b_n"])

    dealt = words.select("word", "n").mapInPandas(deal, "node string, surplus int, deficit int, word string, n long")
    return dealt.groupBy("node").applyInPandas(search, "a string, a_n long, b string, b_n long")


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms(word, form)`` with ``root``, the end of the chain of forms from each word.
    Each pass doubles the steps taken; a chain is short, as each form is
    ``FORM_RATIO`` times as frequent as the one before."""
    steps = checkpoint(forms.withColumn("root", F.col("form")))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = steps.join(ahead, "root")
        if further.isEmpty():
            return steps
        steps = steps.join(ahead, "root", "left")
        steps = checkpoint(steps.select("word", "form", F.coalesce("next", "root").alias("root")))


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The words of ``docs`` with the usual spelling of each: those of at least
    ``least_letters`` letters that occur at least ``least_count`` times (:func:`word_counts`)."""
    return usual_spellings(word_counts(docs, text, least_letters).where(F.col("n") >= least_count))


def usual_spellings(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """``words(word, n)``, one row per word of small or accented letters, with ``form``,
    ``root``, ``n_near`` and ``form_n``.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them (the
    first in code-point order among equals) if it is ``ratio`` times as frequent as the
    word, else null, and ``form_n`` its count. ``root`` follows forms to the last one; a
    word without a form is its own root. Null words are left out."""
    words = checkpoint(words.where("word is not null").select("word", "n"))
    pairs = near_words(words)
    ways = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    near = pairs.select(F.inline(ways)).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("first")
    )
    usual = -F.col("first.less") >= ratio * F.col("n")
    judged = checkpoint(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("first.near")).alias("form"),
            F.when(usual, -F.col("first.less")).alias("form_n"),
        )
    )
    roots = with_roots(judged.where("form is not null").select("word", "form")).select("word", "root")
    joined = judged.join(roots, "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

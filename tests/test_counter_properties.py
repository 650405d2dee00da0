"""Counters written as text: examples with their values, and what holds for any number."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendrank.functions.counters import normalize_counter

EXAMPLES = {
    "1,234": 1234, " 12 ": 12, "\t7　": 7, "-5.9": -5, "1e3": 1000, "1_000": 1000, "0012": 12, "+4": 4, "3.": 3,
    "25亿": 2_500_000_000, "1.13万": 11_299, "1,2万": 120_000, "万": 0, "1.2 万": 0, "-1.5万": 0,
    "--": 0, "": 0, "1.2.3": 0, "1d": 0, "inf": 0, "nan": 0, "1e999": 0, "9223372036854775807": 2**63 - 1,
}


def parsed(spark, texts: list[str]) -> list[int]:
    rows = [(i, json.dumps({"v": t}, ensure_ascii=False)) for i, t in enumerate(texts)]
    value = normalize_counter(F.try_variant_get(F.parse_json("doc"), "$.v", "variant"))
    out = spark.createDataFrame(rows, "i int, doc string").select("i", value.alias("n")).collect()
    return [r.n for r in sorted(out, key=lambda r: r.i)]


def test_examples(spark):
    assert dict(zip(EXAMPLES, parsed(spark, list(EXAMPLES)), strict=True)) == EXAMPLES


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(0, 90_000_000), min_size=30, max_size=60))
def test_ways_to_write_a_number(spark, numbers):
    """Commas and white space around a number change nothing, 万 and 亿 scale it, a fraction
    is cut off, a sign turns it round, and a stray letter makes it unreadable."""
    ways = {"{:,}": 1, " {}\n": 1, "{}.99": 1, "-{}": -1, "{}万": 10**4, "{:,}亿": 10**8, "{}x": 0}
    for way, factor in ways.items():
        assert parsed(spark, [way.format(n) for n in numbers]) == [factor * n for n in numbers], way

"""Blended scores and quiet rounds, worked out by hand."""

from __future__ import annotations

import math

import pytest

from trendrank.config import COUNTERS
from trendrank.operators import analytics


def _gains(spark, rows: list[tuple]):
    """Scored rows of (round_id, category, view gain, like gain)."""
    deltas = {f"{c}_delta": 0 for c in COUNTERS}
    rows = [{"round_id": r, "category": c} | deltas | {"view_delta": v, "like_delta": k} for r, c, v, k in rows]
    return spark.createDataFrame(rows, "round_id bigint, category string, " + ", ".join(f"{d} bigint" for d in deltas))


def test_quiet_rounds(spark):
    rows = [
        (1, "games", 9, 0), (1, "music", 0, 1),
        # One category's gains cancel out, so only one is left.
        (2, "games", 50, 0), (2, "music", 5, 0), (2, "music", 0, -5),
        (3, "games", 5, 0), (3, "music", 4, 0), (3, "food", 0, 0),
        (None, "games", 20, 0), (None, "food", 1, 0),
    ]
    decided = analytics.quiet_round_suppression(_gains(spark, rows))
    out = decided.select("round_id", "categories", "nonzero_categories", "raw_total", "quiet", "reason").collect()
    assert {r.round_id: tuple(r)[1:] for r in out} == {
        1: (2, 2, 10, False, None),
        2: (2, 1, 50, True, "few_nonzero_categories"),
        3: (3, 2, 9, True, "small_raw_total"),
        None: (2, 2, 21, False, None),
    }
    report = spark.createDataFrame([(1,), (2,), (3,), (None,)], "round_id bigint")
    assert {r.round_id for r in analytics.suppress_quiet_rounds(report, decided).collect()} == {1, None}


def test_blended_score(spark):
    rows = [
        # Views rose from 100 to 120 with a weighted gain of 20, undecayed.
        (0, 120, 20, 20.0, 1.0),
        # First seen: the growth is clipped. Decayed to a half.
        (1, 50, 50, 10.0, 0.5),
        # Views fell from 100 to 10.
        (2, 10, -90, -30.0, 1.0),
        (3, None, 0, 0.0, 1.0),
    ]
    schema = "offset bigint, view bigint, view_delta bigint, weighted_engagement_delta double, decay_factor double"
    scored = spark.createDataFrame(rows, schema).selectExpr("0 AS partition", "*", "'v' AS bvid", "'games' AS category", "1L AS round_id")
    got = {r.offset: r.blended_score for r in analytics.blended_trend_score(scored).collect()}
    assert got == pytest.approx({
        0: 0.4 * math.log(121) + 0.4 * math.log(21) + 0.2 * 0.2,
        1: 0.5 * (0.4 * math.log(51) + 0.4 * math.log(11) + 0.2 * 0.5),
        2: 0.4 * math.log(11) - 0.4 * math.log(31) - 0.2 * 0.5,
        3: 0.0,
    })

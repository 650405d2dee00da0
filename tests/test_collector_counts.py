"""Counts per collector pass, worked out by hand on a few listings made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from trendrank.operators import ingest
from trendrank.session import prepare_session
from trendrank.sources.tables import CATEGORY_SCHEMA, LISTING_SCHEMA

START = dt.datetime(2026, 3, 2)


def _response(response_id: int, minute: int, rid: int, videos: dict[str, int]) -> tuple:
    """Collector 7's hot list of category ``rid``: video ids with their views, in order."""
    items = [{"bvid": v, "title": v, "pubdate": 1772000000, "duration": 60, "stat": {"view": n}} for v, n in videos.items()]
    begun = START + dt.timedelta(minutes=minute)
    body = json.dumps({"code": 0, "data": items})
    return response_id, 7, begun, rid, "hot", begun + dt.timedelta(seconds=response_id), body


@pytest.fixture(scope="module")
def landed(spark):
    prepare_session(spark)
    rows = [
        _response(1, 0, 1, {"a": 10, "b": 0}),
        # The second pass visits music (2) before games (1).
        _response(2, 5, 1, {"a": 12, "c": 3, "d": 0, "e": 0}),
        _response(3, 5, 2, {"c": 3, "b": 1}),
        # The third finds nothing in games.
        _response(4, 10, 1, {}),
        _response(5, 10, 2, {"b": 0, "f": 9}),
    ]
    categories = spark.createDataFrame([(1, "games", 2), (2, "music", 1)], CATEGORY_SCHEMA)
    return spark.createDataFrame(rows, LISTING_SCHEMA), categories


def test_zero_engagement_counts(landed):
    listings, categories = landed
    out = ingest.zero_engagement_counts(ingest.build_snapshots(listings, categories), listings)
    assert sorted(tuple(r) for r in out.collect()) == [
        (7, 1, "games", 1, 1, 1, 1, "games:1/1"),
        (7, 2, "games", 2, 2, 3, 3, "games:3/3"),
        (7, 2, "music", 2, 0, 2, 0, "music:2/0"),
        (7, 3, "games", 0, 0, 3, 3, "games:3/3"),
        (7, 3, "music", 1, 1, 3, 1, "music:3/1"),
    ]


def test_round_totals(landed):
    out = ingest.round_totals(ingest.ingest_snapshots(*landed))
    rows = out.select("collector_id", "round_id", "category", "sent", "total_raw").collect()
    assert sorted(tuple(r) for r in rows) == [
        (7, 1, "games", 2, 2),
        (7, 2, "games", 4, 6),
        (7, 2, "music", 2, 6),
        (7, 3, "music", 2, 2),
    ]


def test_first_seen_videos(landed):
    """By round, then by the order in which categories are visited, then by position."""
    rows = ingest.first_seen_videos(ingest.ingest_snapshots(*landed)).collect()
    first = {r.bvid: (r.collector_id, r.round_id, r.response_id, r.position) for r in rows}
    assert len(rows) == len(first)
    assert first == {
        "a": (7, 1, 1, 0),
        "b": (7, 1, 1, 1),
        "c": (7, 2, 3, 0),
        "d": (7, 2, 2, 2),
        "e": (7, 2, 2, 3),
        "f": (7, 3, 5, 1),
    }

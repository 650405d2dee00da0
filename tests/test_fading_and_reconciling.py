"""Decay rates from hand-worked snapshots, and listed videos matched with the topic.

All messages and listings here are made up for the tests.
"""

from __future__ import annotations

import json
import math
import os
from datetime import datetime, timedelta

import pytest

from trendrank.config import SkewSettings
from trendrank.operators import fading, ingest, reconcile, scoring
from trendrank.session import prepare_session
from trendrank.sources import tables

START = datetime(2024, 5, 1)


def topic(spark, rows: list[tuple]):
    """Messages ``(video, category, hours after publication, views)`` in order of arrival.
    Publication is at midnight UTC, which is 08:00 on the wire."""
    messages = []
    for offset, (bvid, category, hours, view) in enumerate(rows):
        at = START + timedelta(hours=hours)
        fields = {"bvid": bvid, "pubdate": "2024-05-01 08:00:00", "category": category, "view": view, "collect_time": f"{at:%Y-%m-%d %H:%M:%S}"}
        messages.append((None, json.dumps(fields).encode(), "topic", 0, offset, at, 0))
    return spark.createDataFrame(messages, tables.TOPIC_SCHEMA)


def test_decay_rates_worked_by_hand(spark):
    """``fades`` gains 800, 400 and 200 an hour at ages 1, 2 and 3: it halves every hour.
    ``grows`` doubles. ``falls`` loses views at age 2 and so has a single age; the first
    snapshot of a video has no gain at all."""
    prepare_session(spark)
    rows = [("a", "fades", 0, 5), ("a", "fades", 1, 805), ("a", "fades", 2, 1205), ("a", "fades", 3, 1405)]
    rows += [("b", "grows", 0, 0), ("b", "grows", 1, 100), ("b", "grows", 2, 300), ("b", "grows", 2, 900), ("c", "falls", 0, 0)]
    rows += [("c", "falls", 1, 10), ("c", "falls", 2, 5), (None, "fades", 9, 1), (None, "fades", 10, 9)]
    got = {r.category: r for r in fading.fit_decay_rate(topic(spark, rows)).collect()}
    assert got.keys() == {"fades", "grows"}
    assert got["fades"].ages == 3 and math.isclose(got["fades"].decay_rate, math.log(2)) and math.isclose(got["fades"].half_life_hours, 1)
    assert math.isclose(got["grows"].decay_rate, -math.log(2)) and got["grows"].half_life_hours is None


@pytest.mark.parametrize("skew", [SkewSettings(), SkewSettings(hot_rows=20, slice_rows=7)])
def test_listed_videos_meet_their_last_message(spark, data_root, skew):
    """Equals a search through all messages of the video, also where hot videos are split."""
    prepare_session(spark)
    base = os.path.join(data_root, "odd")
    listed = ingest.ingest_snapshots(tables.listing_responses(spark, base), tables.video_categories(spark, base)).cache()
    live = scoring.live_snapshots(tables.snapshot_messages(spark, base)).cache()
    messages = {}
    for m in sorted(live.collect(), key=lambda m: (m.timestamp, m.partition, m.offset)):
        messages.setdefault(m.bvid, []).append(m)
    want = {}
    for r in listed.collect():
        before = [m for m in messages.get(r.bvid, ()) if timedelta() <= r.collect_ts - m.timestamp <= timedelta(hours=24)]
        m = before[-1] if before else None
        age = m and (r.collect_ts - m.timestamp) // timedelta(microseconds=1)
        want[r.response_id, r.position] = m and (m.partition, m.offset, age, r.view - (m.view or 0))
    matched = reconcile.last_published(listed.select("collector_id", "round_id", "category", "response_id", "position", "bvid", "view", "collect_ts"), live, skew=skew)
    rows = matched.collect()
    assert len(rows) == len(want)
    assert {(r.response_id, r.position): None if r.age_us is None else (r.partition, r.offset, r.age_us, r.view_gap) for r in rows} == want
    totals = reconcile.unmatched_by_round(matched).collect()
    assert sum(r.listed for r in totals) == len(want) and sum(r.unmatched for r in totals) == sum(v is None for v in want.values())
    assert 0 < sum(r.unmatched for r in totals) < len(want)

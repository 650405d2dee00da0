"""Gains of one video, whatever the order and the micro-batches its snapshots are read in."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from trendrank.streaming import state_functions
from trendrank.streaming.state_functions import NOTHING, SNAPSHOT_NUMBERS, CounterGains

HOUR_US = 3600 * 1_000_000


class _Value:
    """In-memory stand-in for a value in keyed state."""

    def __init__(self):
        self.held = None

    def exists(self):
        return self.held is not None

    def get(self):
        return self.held

    def update(self, value):
        self.held = value


class _Map(dict):
    getValue = dict.__getitem__
    updateValue = dict.__setitem__


class _Handle:
    def getValueState(self, *_):
        return _Value()

    def getMapState(self, *_):
        return _Map()


def _frame(snapshots: list[tuple[int, int, int]]) -> pd.DataFrame:
    """Snapshots of (hour of arrival, offset, views), read together."""
    numbers = [np.array([h * HOUR_US, 0, o, 1, 0, v, *[0] * (len(SNAPSHOT_NUMBERS) - 6)]) for h, o, v in snapshots]
    return pd.DataFrame({"snapshot": numbers, "title": [f"t{o}" for _, o, _ in snapshots], "category": "games"})


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(-50, 200), st.integers(0, 2**60)), min_size=1, max_size=20), st.data())
def test_gains_hold_in_any_order(arrivals, data):
    snapshots = [(hour, offset, views) for offset, (hour, views) in enumerate(arrivals)]
    # Some are read twice.
    read = data.draw(st.permutations(snapshots + data.draw(st.lists(st.sampled_from(snapshots), max_size=5))))
    size = data.draw(st.integers(1, len(read)))
    processor = CounterGains()
    processor.init(_Handle())
    held, titles = {}, {}
    for i in range(0, len(read), size):
        for out in processor.handleInputRows(("v",), iter([_frame(read[i : i + size])]), None):
            for row in out.itertuples():
                offset = int(row.snapshot[2])
                held[offset] = max(held.get(offset, ((NOTHING - 1,), 0)), (tuple(row.measured_from), int(row.gains[0])))
                if not row.correction:
                    assert offset not in titles
                    titles[offset] = row.title
    want, before = {}, 0
    for _, offset, views in sorted(snapshots):
        want[offset], before = views - before, views
    assert {o: gain for o, (_, gain) in held.items()} == want
    assert titles == {o: f"t{o}" for o in want}


def test_a_video_with_many_snapshots_is_handed_on_in_parts():
    size, frames = 4_000, 6
    read = (_frame([(n // 1_000, n, 2 * n) for n in range(i * size, (i + 1) * size)]) for i in range(frames))
    processor = CounterGains()
    processor.init(_Handle())
    parts = list(processor.handleInputRows(("v",), read, None))
    assert max(map(len, parts)) <= 10_000
    rows = pd.concat(parts)
    assert [int(s[2]) for s in rows["snapshot"]] == list(range(size * frames))
    assert [int(g[0]) for g in rows["gains"]] == [0, *[2] * (size * frames - 1)]
    assert rows["title"].tolist() == [f"t{n}" for n in range(size * frames)]


def test_a_video_that_fills_a_micro_batch_is_not_held_whole(monkeypatch):
    monkeypatch.setattr(state_functions, "_ROWS_IN_MEMORY", 2_000, raising=False)
    monkeypatch.setattr(state_functions, "_ROWS_AT_ONCE", 1_000)
    days, a_day = 50, 2_000
    # Each frame holds every day, and views rise by one from snapshot to snapshot.
    frames = (_frame([(24 * d, n, d * a_day + n + 1) for d in range(days) for n in range(i, i + 20)]) for i in range(0, a_day, 20))
    processor = CounterGains()
    processor.init(_Handle())
    processor.packed.updateValue = lambda day, value: None
    tracemalloc.start()
    try:
        gains = [g[0] for frame in processor.handleInputRows(("v",), frames, None) for g in frame["gains"]]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert gains == [1] * days * a_day
    assert peak < days * a_day * len(SNAPSHOT_NUMBERS) * 8

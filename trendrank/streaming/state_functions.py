"""Per-key state of the streaming jobs.

Each function sees one key's rows of one micro-batch (as pandas frames) and its saved
state; the work is vectorised with numpy.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from trendrank.config import COUNTERS

DELTA_NAMES = [f"{c}_delta" for c in COUNTERS]
POSITION = ["arrived_us", "partition", "offset"]

# The numbers of a snapshot, in the order in which they are packed into one array: its
# arrival position, then what it says.
SNAPSHOT_NUMBERS = [*POSITION, "round_id", "collected_us", *COUNTERS]
# Stands for a missing round number, and for the position of a predecessor that there is not.
NOTHING = -(2**63)

# Output and state schemas (DDL) of the stateful steps.
GAINS_OUTPUT = (
    "bvid string, title string, category string, snapshot array<bigint>, gains array<bigint>, "
    "measured_from array<bigint>, correction boolean"
)
FIRST_SEEN_OUTPUT = "bvid string, partition int, offset bigint, round_id bigint, category string, arrived_us bigint"
FIRST_SEEN_STATE = "arrived_us bigint, partition int, offset bigint"

_WIDTH = len(SNAPSHOT_NUMBERS)
_COUNTERS_AT = _WIDTH - len(COUNTERS)
_DAY_US = 24 * 3600 * 1_000_000
# Rows of one video that are handed on at once. As objects they take many times the room
# that they have in an array.
_ROWS_AT_ONCE = 10_000
# New rows of one video that are held in memory; more wait in a temporary file.
_ROWS_IN_MEMORY = 100_000
# New rows carry the numbers of their texts behind their own numbers, and known ones -1.
_TITLE, _CATEGORY = _WIDTH, _WIDTH + 1


class NewSnapshots:
    """The snapshots that a micro-batch brings for one video, to be read day by day. One video
    may fill most of a micro-batch, so only a bounded number of rows is held in memory."""

    def __init__(self) -> None:
        self.waiting, self.size, self.days = [], 0, {}
        self.file = None

    def add(self, rows: np.ndarray) -> None:
        self.waiting.append(rows)
        self.size += len(rows)
        if self.size > _ROWS_IN_MEMORY:
            self.file = self.file or tempfile.TemporaryFile()
            for day, part in self._by_day():
                self.days.setdefault(day, []).append((self.file.tell(), len(part)))
                self.file.write(part.tobytes())

    def finish(self) -> None:
        for day, part in self._by_day():
            self.days.setdefault(day, []).append((part, len(part)))

    def _by_day(self) -> Iterator[tuple[int, np.ndarray]]:
        if self.waiting:
            rows = np.vstack(self.waiting)
            self.waiting, self.size = [], 0
            day = rows[:, 0] // _DAY_US
            for d in np.unique(day).tolist():
                yield d, rows[day == d]

    def after(self, known: np.ndarray, day: int) -> np.ndarray:
        """``known`` snapshots, followed by the new ones of ``day``."""
        parts = self.days.pop(day)
        rows = np.full((len(known) + sum(n for _, n in parts), _WIDTH + 2), -1)
        rows[: len(known), :_WIDTH] = known
        end = len(known)
        for part, n in parts:
            if isinstance(part, int):
                self.file.seek(part)
                part = np.frombuffer(self.file.read(n * rows[0].nbytes), dtype="int64").reshape(n, -1)
            rows[end : end + n] = part
            end += n
        return rows

    def close(self) -> None:
        if self.file:
            self.file.close()


class CounterGains(StatefulProcessor):
    """Difference each snapshot against the video's previous one in arrival order, in
    whatever order they are read.

    State keeps the numbers of a video's snapshots, packed by day of arrival, and never
    expires. A micro-batch writes only the days that it adds to, and reads their neighbours.
    A snapshot that arrived between two known ones changes the gains of the later one: that
    one is emitted again as a ``correction``, without its title and category. Of all rows
    emitted for a snapshot, the one measured from the latest position holds
    (:func:`trendrank.streaming.jobs.settled_gains`). Copies are dropped.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.slices = handle.getValueState("slices", "numbers array<bigint>")
        self.packed = handle.getMapState("packed", "slice bigint", "snapshots binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # Pandas costs about a millisecond per step and video, so the work is done on arrays. A
        # text that repeats is kept once.
        new, texts = NewSnapshots(), {}
        try:
            for frame in rows:
                if len(frame):
                    named = [[texts.setdefault(t, len(texts)) for t in frame[name]] for name in ("title", "category")]
                    new.add(np.column_stack([np.vstack(frame["snapshot"].to_list()), *named]))
            new.finish()
            # The last place answers for rows that are not of this micro-batch.
            names = np.array([*texts, None], dtype=object)
            held, size = [], 0
            for emitted in self._gains(new):
                held.append(emitted)
                size += len(emitted[0])
                if size >= _ROWS_AT_ONCE:
                    yield self._frame(key[0], names, held)
                    held, size = [], 0
            if held:
                yield self._frame(key[0], names, held)
        finally:
            new.close()

    def _known(self, day: int) -> np.ndarray:
        return np.frombuffer(self.packed.getValue((day,))[0], dtype="int64").reshape(-1, _WIDTH)

    def _gains(self, new: NewSnapshots) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows to be emitted, each with the one before it, day by day. Adds to the state."""
        known = list(self.slices.get()[0]) if self.slices.exists() else []
        everything = sorted(set(new.days).union(known))
        if len(everything) > len(known):
            self.slices.update((everything,))
        nothing = np.array([[NOTHING] * len(POSITION) + [0] * (_WIDTH + 2 - len(POSITION))])
        nothing[0, _TITLE:] = -1
        last = nothing
        for i, day in enumerate(everything):
            if day not in new.days:
                if last is not None and last[0, _TITLE] >= 0:
                    yield np.append(self._known(day)[:1], [[-1, -1]], axis=1), last
                last = None
                continue
            if last is None:
                last = np.append(self._known(everything[i - 1])[-1:], [[-1, -1]], axis=1)
            merged = new.after(self._known(day) if day in known else np.empty((0, _WIDTH), dtype="int64"), day)
            order = np.lexsort((merged[:, 2], merged[:, 1], merged[:, 0]))
            position = merged[order, : len(POSITION)]
            first = np.append(True, (position[1:] != position[:-1]).any(axis=1))
            merged = merged[order[first]]
            del order, position, first

            fresh = merged[:, _TITLE] >= 0
            if fresh.any():
                self.packed.updateValue((day,), (merged[:, :_WIDTH].tobytes(),))
            every = np.flatnonzero(fresh | np.append(last[0, _TITLE] >= 0, fresh[:-1]))
            for start in range(0, len(every), _ROWS_AT_ONCE):
                emitted = every[start : start + _ROWS_AT_ONCE]
                previous = merged[emitted - 1]
                if emitted[0] == 0:
                    previous[0] = last[0]
                yield merged[emitted], previous
            last = merged[-1:].copy()

    @staticmethod
    def _frame(bvid: str | None, names: np.ndarray, held: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        current, previous = (np.vstack(rows) for rows in zip(*held, strict=True))
        return pd.DataFrame(
            {
                "bvid": [bvid] * len(current),
                "title": names[current[:, _TITLE]],
                "category": names[current[:, _CATEGORY]],
                "snapshot": list(current[:, :_WIDTH]),
                "gains": list(current[:, _COUNTERS_AT:_WIDTH] - previous[:, _COUNTERS_AT:_WIDTH]),
                "measured_from": list(previous[:, : len(POSITION)]),
                "correction": current[:, _TITLE] < 0,
            }
        )

    def close(self) -> None:
        pass


def first_sighting(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Emit a video's first snapshot in arrival order. Later ones are ignored; one that is
    read later but arrived earlier is emitted too, and replaces the first."""
    best = None
    for frame in frames:
        head = frame.sort_values(POSITION, kind="mergesort").head(1)
        best = head if best is None else pd.concat([best, head]).sort_values(POSITION, kind="mergesort").head(1)
    if best is None or best.empty:
        return
    position = tuple(int(v) for v in best[POSITION].iloc[0])
    if state.exists and tuple(state.get) <= position:
        return
    state.update(position)
    yield best[["bvid", "partition", "offset", "round_id", "category", "arrived_us"]]
